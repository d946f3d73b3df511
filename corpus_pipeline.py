"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the directory of the input tables ``documents``, ``labels`` and ``benchmark``. All
stages except the last preserve their input columns, regardless of name. Every stage evaluates the
full text, including rows with null or duplicate ids, and returns empty output for empty input.

When run as a script, it takes the input directory and a new output directory.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import decontamination, queries, simhash, substrings
from orderloom.llm.joins import stored
from orderloom.session import cluster_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Duplicate rows collapse to one row, as do all null and empty texts together.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings and drop documents left with no words.

    Texts that were already null or empty are kept. ``n_chars`` is recomputed for modified texts.
    """
    # Make the name longer than any existing column name to avoid a collision.
    removed_count_col = "n_removed" + "_" * max(map(len, docs.columns))
    is_modified = F.col(removed_count_col) > 0
    deduped_df = substrings.remove_duplicate_substrings(
        docs, count_column=removed_count_col
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return deduped_df.filter(~is_modified | (F.col("text") != "")).drop(
        removed_count_col
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as byte-level BPE token ids, with digests for round-trip verification.

    Returns one row per input row. Null and empty texts produce no tokens.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_contaminated),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    Each output is released once the next is written, so scratch space holds at most two at a time.
    """
    return _after(queries.read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@stored
def _after(
    docs: DataFrame, stages: list[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    *upstream_stages, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _after(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean token ids."
    )
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new Parquet folder for the result")
    arguments = parser.parse_args()
    run(cluster_session(), arguments.tables).write.parquet(arguments.output)
