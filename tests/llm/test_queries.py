"""Tests for the LLM queries and corpus pipeline, using the supplied tables and synthetic cases."""

import hashlib
import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.runtime import materialize, get_checkpoint_dir
from orderloom.sources import files
from tests.comparing import assert_same_table, sort_rows, collect_sorted
from tests.llm import brute_force
from tests.llm.samples import (
    preserves_conflicting_columns,
    random_text,
    create_partitioned_df,
    with_conflicting_columns,
)

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
SQL = {
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.nearest_neighbours: queries.NEAREST_NEIGHBOURS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.contamination: queries.CONTAMINATION_SQL,
}


def read_input_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return sorted(zip(*table.to_pydict().values(), strict=True))


def pack_token_ids(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folders, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{folders['supplied']}/{name}.parquet'"
            )
        assert_same_table(
            query(spark, folders["supplied"]), pa.table(connection.sql(SQL[query]))
        )


def test_main_text_matches_article_content(spark, folders):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    pages = read_input_rows(folders["larger"], "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted(queries.main_text(spark, folders["larger"])) == expected


def test_toxicity_precision_and_recall_on_holdout(spark, folders):
    data_dir = str(Path(folders["larger"]).with_name("sf0.1"))
    labels = dict(read_input_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = collect_sorted(queries.toxicity_scores(spark, data_dir))
    assert [row[:1] for row in scored] == read_input_rows(
        data_dir, "documents", "doc_id"
    )
    for doc_id, held_out, score, predicted in scored:
        assert (held_out, predicted) == (
            zlib.crc32(b"%d" % doc_id) % 4 == 2,
            score >= 0.3,
        )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 9 * max(
        outcomes.count((1, 0)), outcomes.count((0, 1)), 5
    )


def test_toxicity_per_class_recall_with_small_training_set(spark, folders):
    labels = dict(read_input_rows(folders["larger"], "labels", "doc_id", "toxic"))
    scored = collect_sorted(queries.toxicity_scores(spark, folders["larger"]))
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    for label in (0, 1):
        assert outcomes.count((label, label)) >= 9 * max(
            outcomes.count((label, 1 - label)), 1
        )


def test_simhash_groups(spark, folders):
    docs = read_input_rows(folders["supplied"], "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    components = brute_force.components(fingerprints, edges)
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            min(components[doc_id]),
            len(components[doc_id]),
        )
        for doc_id in fingerprints
    ]
    assert (
        collect_sorted(queries.simhash_groups(spark, folders["supplied"])) == expected
    )


def test_balanced_shards(spark, folders):
    docs = read_input_rows(folders["larger"], "documents", "doc_id", "text")
    result = queries.balanced_shards(spark, folders["larger"])
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert collect_sorted(result, "doc_id", "size", "text_crc32") == expected
    sizes = [size for _, size in result.groupBy("shard").sum("size").collect()]
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row[1] for row in expected)
    )


def test_token_queries_match_reference_encoder(spark, folders):
    encode = brute_force.rank_encoder(brute_force.published_ranks())
    offset = 0
    expected_compressed, expected_round_trips = [], []
    for doc_id, text in read_input_rows(
        folders["supplied"], "documents", "doc_id", "text"
    ):
        token_ids = encode(text)
        expected_round_trips.append(
            (
                doc_id,
                len(token_ids),
                sha256(pack_token_ids(token_ids)),
                sha256(text.encode()),
            )
        )
        expected_compressed.append(
            (
                doc_id,
                offset,
                len(token_ids) + 1,
                zlib.crc32(pack_token_ids([*token_ids, 2])),
            )
        )
        offset += len(token_ids) + 1
    assert (
        collect_sorted(queries.compressed_tokens(spark, folders["supplied"]))
        == expected_compressed
    )
    assert (
        collect_sorted(queries.bpe_round_trip(spark, folders["supplied"]))
        == expected_round_trips
    )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # "Grumblewit" is an insult made up for this test.
    toxic = {
        doc_id: f"{random_text(doc_id, 20)} grumblewit {random_text(-doc_id - 900, 20)}"
        for doc_id in range(100, 140)
    }
    clean = {doc_id: random_text(doc_id, 40) for doc_id in range(60)} | {
        60: None,
        None: random_text(61, 60_000),
    }
    passage = random_text(200, 55)
    benchmark_text = random_text(201, 20)
    duplicates = {70: clean[1], 71: clean[2].upper(), 72: ""}
    overlapping = {
        80: f"{random_text(80, 200)}\n{passage}",
        81: f"{passage} {random_text(81, 200)}",
        82: passage,
    }
    texts = (
        clean
        | toxic
        | duplicates
        | overlapping
        | {90: f"{random_text(90, 100)} {benchmark_text}"}
    )
    rows = [
        (doc_id, text, len(text or ""))
        for doc_id, text in [*texts.items(), (3, clean[3])]
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    labels = [
        (doc_id, int(doc_id in toxic)) for doc_id in [*range(45), *range(100, 130)]
    ]
    tables = {
        "documents": docs_df,
        "labels": create_partitioned_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_partitioned_df(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    *filter_stages, (_, encode_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [toxic, duplicates, [82], [90]], strict=True
    ):
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert docs_df.dtypes == input_df.dtypes
        assert {doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id")} == set(
            texts
        ), name
    texts |= {doc_id: random_text(doc_id, 200) for doc_id in (80, 81)}
    expected = sort_rows(
        (doc_id, text, len(text or "")) for doc_id, text in texts.items()
    )
    assert collect_sorted(docs_df, "doc_id", "text", "n_chars") == expected
    assert preserves_conflicting_columns(docs_df)

    reference_encoder = brute_force.rank_encoder(brute_force.published_ranks())
    encoded = collect_sorted(
        encode_stage(spark, docs_df, str(tmp_path)), "doc_id", "ids"
    )
    assert encoded == [
        (doc_id, pack_token_ids(reference_encoder(text)))
        for doc_id, text, _ in expected
    ]


def test_pipeline_handles_empty_tables(spark, folders, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(Path(folders["supplied"], f"{name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns[:2] == ["doc_id", "n_tokens"]


def test_pipeline_deletes_checkpoint_after_next_stage_materializes(
    spark, folders, monkeypatch
):
    checkpoint_dir = files.absolute_path(spark, get_checkpoint_dir(spark))
    checkpoint_files = []
    exists_by_stage = []

    def spy_stage(spark, docs_df, sf_dir):
        checkpoint_files.extend(
            path for path in docs_df.inputFiles()[:1] if checkpoint_dir in path
        )
        exists_by_stage.append([files.exists(spark, path) for path in checkpoint_files])
        return materialize(docs_df)

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", spy_stage)] * 4)
    result = corpus_pipeline.run(spark, folders["supplied"])
    assert exists_by_stage == [[], [True], [False, True], [False, False, True]]
    assert not files.exists(spark, checkpoint_files[-1])
    assert collect_sorted(result, "doc_id") == read_input_rows(
        folders["supplied"], "documents", "doc_id"
    )
