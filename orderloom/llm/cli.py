"""CLI with one subcommand per corpus operator. Each reads Parquet and writes to a new directory."""

import argparse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from orderloom.llm import (
    byte_bpe,
    decontamination,
    sharding,
    simhash,
    style_tree,
    substrings,
    token_files,
    top_k,
    toxicity,
    url_filter,
)
from orderloom.runtime import scratch_scope
from orderloom.session import cluster_session, local_session
from orderloom.sources import files


def filter_urls(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Keep pages whose URL is allowed by the rules."""
    return url_filter.apply_url_rules(pages, rules, default).filter("verdict = 'allow'")


def extract_text(pages: DataFrame, min_importance: float) -> DataFrame:
    """Extract the main text from web pages."""
    return style_tree.extract_main_text(pages, min_importance)


def fit_toxicity(docs: DataFrame, labels: DataFrame, output: str) -> None:
    """Train a toxicity model on labeled documents and save it."""
    toxicity.fit_toxicity(docs, labels).save(docs.sparkSession, output)


def drop_toxic(docs: DataFrame, model: str, threshold: float) -> DataFrame:
    """Keep documents that a saved toxicity model scores below the threshold."""
    return toxicity.ToxicityModel.load(docs.sparkSession, model).drop_toxic(
        docs, threshold
    )


def drop_copies(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Keep one document per group of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words, max_distance)


def cut_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Remove duplicate substrings from documents."""
    return substrings.remove_duplicate_substrings(docs, min_words)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Keep documents with less than 5 percent benchmark overlap."""
    return decontamination.drop_contaminated(docs, benchmark, window_words)


def shard(docs: DataFrame, shards: int, output: str) -> None:
    """Write documents to shards of roughly equal byte size."""
    sharding.write_shards(docs, output, shards)


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids."""
    return byte_bpe.encode_documents(docs, _load_bpe_model(ranks))


def decode(encoded_df: DataFrame, ranks: str) -> DataFrame:
    """Decode byte-level BPE token ids to bytes."""
    return byte_bpe.decode_documents(encoded_df, _load_bpe_model(ranks))


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, output: str) -> None:
    """Write the token ids of all documents as one compressed stream."""
    token_files.write_token_files(docs, output, tokenizer, end_id)


def search(embeddings: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Find the embeddings with the highest inner product for each query."""
    vector = top_k.quantize("embedding").alias("vector")
    query_vectors, candidate_vectors = (
        df.select("vec_id", vector) for df in (queries, embeddings)
    )
    return top_k.top_inner_products(query_vectors, candidate_vectors, top)


def _load_bpe_model(ranks: str) -> bytes:
    return byte_bpe.build_sentencepiece_model(byte_bpe.read_ranks(ranks))


# Options that point to additional Parquet tables, mapped to their expected columns.
_TABLES = {
    "rules": "host, path, verdict",
    "labels": "doc_id, toxic",
    "benchmark": "item_id, text",
    "queries": "vec_id, embedding",
}
# Option definitions as (type, default, help text). Options without a default are required.
_OPTIONS = {
    "default": (str, "allow", "verdict for a URL that no rule fits"),
    "min_importance": (
        float,
        style_tree.MIN_IMPORTANCE,
        "branches below it are template",
    ),
    "model": (str, None, "folder that fit-toxicity wrote"),
    "threshold": (float, toxicity.THRESHOLD, "least score that counts as toxic"),
    "shingle_words": (int, simhash.SHINGLE_WORDS, "words per shingle"),
    "max_distance": (
        int,
        simhash.MAX_DISTANCE,
        "most bits in which near copies differ",
    ),
    "min_words": (
        int,
        substrings.MIN_WORDS,
        "shortest passage that counts as a repeat",
    ),
    "window_words": (
        int,
        decontamination.WINDOW_WORDS,
        "shortest passage that counts as a hit",
    ),
    "shards": (int, None, "number of shards"),
    "ranks": (str, None, "local file of tokens in base64 and their ranks"),
    "tokenizer": (str, None, "local JSON file of the tokenizers library"),
    "end_id": (int, None, "id that closes every document"),
    "top": (int, 10, "matches per query"),
} | {
    name: (str, None, f"Parquet table of {columns}")
    for name, columns in _TABLES.items()
}
_COMMANDS = {
    filter_urls: "rules default",
    extract_text: "min_importance",
    fit_toxicity: "labels output",
    drop_toxic: "model threshold",
    drop_copies: "shingle_words max_distance",
    cut_repeats: "min_words",
    decontaminate: "benchmark window_words",
    shard: "shards output",
    encode: "ranks",
    decode: "ranks",
    write_tokens: "tokenizer end_id output",
    search: "queries top",
}


def make_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("input", help="Parquet table to read")
    common.add_argument("output", help="new folder for the result")
    common.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Prepare text corpora."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), parents=[common], help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in filter(_OPTIONS.get, arg_names.split()):
            arg_type, default, help_text = _OPTIONS[name]
            flag = f"--{_to_kebab_case(name)}"
            required = default is None
            subparser.add_argument(
                flag, type=arg_type, default=default, required=required, help=help_text
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, failing fast if the output path already exists."""
    args = make_parser().parse_args(argv)
    spark = local_session(args.local) if args.local else cluster_session()
    options = {name: getattr(args, name) for name in _COMMANDS[args.job].split()}
    try:
        if files.exists(spark, args.output):
            raise FileExistsError(f"{args.output} already exists.")
        options |= {
            name: spark.read.parquet(options[name]) for name in options.keys() & _TABLES
        }
        with scratch_scope():
            if (
                result := args.job(spark.read.parquet(args.input), **options)
            ) is not None:
                result.write.parquet(args.output)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"orderloom.llm: {error}") from None
