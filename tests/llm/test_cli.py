"""End-to-end tests for the CLI commands. All texts, pages and URLs are synthetic."""

from itertools import count

import pytest

from orderloom.llm.cli import main
from orderloom.llm.token_files import read_documents
from tests.comparing import collect_sorted
from tests.llm.brute_force import vocabulary_file
from tests.llm.samples import with_ids, random_text, create_partitioned_df


class CliRunner:
    """Write input tables and run CLI commands, using a new output directory for each."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folders = (str(root / str(index)) for index in count())

    def store(self, *df_args):
        create_partitioned_df(self.spark, *df_args).write.parquet(
            path := next(self.folders)
        )
        return path

    def run(self, command, input_path, *options):
        main([command, input_path, output_path := next(self.folders), *options])
        return output_path

    def rows(self, path, *columns):
        return collect_sorted(self.spark.read.parquet(path), *columns)


@pytest.fixture
def shell(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("orderloom.llm.cli.cluster_session", lambda: spark)
    return CliRunner(spark, tmp_path)


def test_filter_urls_then_extract_text(shell):
    html = "<nav>menu</nav><article>news</article>"
    rows = [(1, "x://a.example/", html), (2, "x://b.example/", html)]
    pages_path = shell.store(rows, "page_id long, url string, html string")
    rules_path = shell.store(
        [("b.example", "/", "block")], "host string, path string, verdict string"
    )
    articles_path = shell.run(
        "extract-text", shell.run("filter-urls", pages_path, "--rules", rules_path)
    )
    assert shell.rows(articles_path) == [(1, "x://a.example/", "news")]


def test_cleaning_commands_can_be_chained(shell):
    texts = [
        random_text(0, 30),
        random_text(0, 30),
        f"{random_text(2, 30)} a b c",
        f"a b c {random_text(3, 30)}",
        "x y",
    ]
    docs_path = shell.run("drop-copies", shell.store(with_ids(texts)))
    docs_path = shell.run("cut-repeats", docs_path, "--min-words", "3")
    benchmark_path = shell.store([(1, "X, y!")], "item_id long, text string")
    docs_path = shell.run("decontaminate", docs_path, "--benchmark", benchmark_path)
    assert shell.rows(docs_path, "doc_id", "text") == [
        (doc_id, random_text(doc_id, 30)) for doc_id in (0, 2, 3)
    ]
    assert shell.rows(shell.run("shard", docs_path, "--shards", "3"), "shard") == [
        (0,),
        (1,),
        (2,),
    ]


def test_saved_toxicity_model_filters_new_corpus(shell):
    # "Grumblewit" is an insult made up for this test.
    rows = with_ids(
        f"{random_text(doc_id, 20)}{' grumblewit' * (doc_id % 2)}"
        for doc_id in range(84)
    )
    labels_path = shell.store(
        [(doc_id, doc_id % 2) for doc_id in range(80)], "doc_id long, toxic int"
    )
    model_path = shell.run(
        "fit-toxicity", shell.store(rows[:80]), "--labels", labels_path
    )
    filtered_path = shell.run(
        "drop-toxic", shell.store(rows[80:]), "--model", model_path
    )
    assert shell.rows(filtered_path) == rows[80::2]


def test_token_ids_round_trip(spark, shell):
    docs_path = shell.store([(1, "Hello world")])
    ranks_path = vocabulary_file("byte_bpe_50k.tiktoken")
    decoded_path = shell.run(
        "decode",
        shell.run("encode", docs_path, "--ranks", ranks_path),
        "--ranks",
        ranks_path,
    )
    assert shell.rows(decoded_path, "n_tokens", "decoded") == [(2, b"Hello world")]
    options = "--tokenizer", vocabulary_file("byte_bpe_50k.json"), "--end-id", "2"
    tokens_df = read_documents(spark, shell.run("write-tokens", docs_path, *options))
    assert collect_sorted(tokens_df, "doc_id", "start", "n_tokens") == [(1, 0, 3)]


def test_search_returns_nearest_neighbour(shell):
    embeddings_path = shell.store(
        with_ids([[1.0], [0.5], [-1.0]]), "vec_id long, embedding array<float>"
    )
    output_path = shell.run(
        "search", embeddings_path, "--queries", embeddings_path, "--top", "1"
    )
    assert shell.rows(output_path, "query_id", "vec_id") == [(0, 1), (1, 0), (2, 1)]


def test_invalid_arguments_exit_with_message_and_preserve_input(shell):
    docs_path = shell.store([(1, "a")])
    with pytest.raises(SystemExit, match="already exists"):
        main(["cut-repeats", docs_path, docs_path])
    with pytest.raises(SystemExit, match="must be positive"):
        shell.run("shard", docs_path, "--shards", "0")
    assert shell.rows(docs_path) == [(1, "a")]
