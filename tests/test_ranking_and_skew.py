"""Tests that row numbering and joins stay correct and evenly partitioned under key skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import skew
from orderloom.operators.ranking import (
    get_first_row_per_key,
    number_occurrences,
    add_row_number,
)
from tests.comparing import assert_same_table, physical_plan

ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third share a hot key, a third have a null key, the rest are pairs."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, F.floor(row_id / 6).cast("string")
    )
    return spark.range(ROWS, numPartitions=4).select(
        key.alias("key"), (row_id * 7919 % ROWS * 1_000_003).alias("position")
    )


@pytest.fixture
def many_partitions(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def reference_row_number(df):
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("position")).cast("long")
    )
    return df.withColumn("n", F.when(F.col("key").isNotNull(), row_number))


def max_partition_rows(df):
    max_row_hash = F.max(F.xxhash64(*df.columns))
    sizes_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), max_row_hash
    )
    return max(row.rows for row in sizes_df.collect())


def test_numbers_hot_and_null_keys_without_partition_skew(skewed, many_partitions):
    numbered_df = number_occurrences(skewed, "key", ["position"], "n")
    assert_same_table(numbered_df, reference_row_number(skewed))
    assert max_partition_rows(numbered_df) < ROWS / 10


@pytest.mark.parametrize(
    "share_before", [0.2, 0.99], ids=["hot increment", "hot history"]
)
def test_numbering_continues_after_earlier_rows(skewed, share_before):
    is_history = F.col("position") < ROWS * 1_000_003 * share_before
    history_df = skewed.filter(is_history).select("key")
    numbered_df = number_occurrences(
        skewed.filter(~is_history), "key", ["position"], "n", history_df
    )
    assert_same_table(numbered_df, reference_row_number(skewed).filter(~is_history))


def test_first_row_per_key_applies_partial_limit_before_shuffle(skewed):
    first_rows_df = get_first_row_per_key(skewed, "key", ["position"])
    assert_same_table(
        first_rows_df, reference_row_number(skewed).filter("n = 1").drop("n")
    )
    assert "row_number(), 1, Partial" in physical_plan(first_rows_df)


def test_row_numbers_are_global_across_partitions(skewed, many_partitions):
    numbered_df = add_row_number(skewed, [F.desc("position")], "place")
    expected_df = skewed.withColumn(
        "place", (ROWS - F.col("position") / 1_000_003).cast("long")
    )
    assert_same_table(numbered_df, expected_df)
    assert max_partition_rows(numbered_df) < ROWS / 4


def test_numbering_within_groups_treats_null_as_a_group(skewed):
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("position")).cast("long")
    )
    df = skewed.filter(F.col("key").isNull() | (F.col("key") == "hot"))
    assert_same_table(
        add_row_number(df, ["position"], "n", ["key"]), df.withColumn("n", row_number)
    )


def test_add_row_number_handles_empty_input(skewed):
    assert add_row_number(skewed.limit(0), ["position"], "place").count() == 0


@pytest.mark.parametrize(
    ("limit", "with_hot_keys", "joins"),
    [
        (skew.MAX_BROADCAST_BYTES, True, {"BroadcastHashJoin"}),
        (1000, True, {"BroadcastHashJoin", "SortMergeJoin"}),
        (1000, False, {"SortMergeJoin"}),
    ],
    ids=["small table", "large table, hot keys", "large table, even keys"],
)
@pytest.mark.usefixtures("many_partitions")
def test_lookup_join_matches_left_join(
    skewed, monkeypatch, limit, with_hot_keys, joins
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    facts_df = skewed if with_hot_keys else skewed.filter("key <> 'hot'")
    lookup_df = (
        skewed.filter("key NOT LIKE '%7'")
        .groupBy("key")
        .agg(F.min("position").alias("first"))
    )
    joined_df = skew.lookup_join(facts_df, lookup_df, ["key"])
    assert set(re.findall(r"\w+Join", physical_plan(joined_df))) == joins
    assert_same_table(joined_df, facts_df.join(lookup_df, "key", "left"))
    assert max_partition_rows(joined_df) <= ROWS / 4


def test_long_values_count_against_the_broadcast_limit(spark):
    wide_df = spark.range(80).select(F.repeat(F.lit("x"), 2**20).alias("key"))
    assert not skew.fits_broadcast(wide_df)
    assert skew.fits_broadcast(wide_df.limit(3))


@pytest.mark.parametrize(
    ("keys_per_word", "most_let_through"), [(1, 0.002), (12, 0.12), (100, 1)]
)
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, keys_per_word, most_let_through
):
    monkeypatch.setattr(skew, "FILTER_WORDS", 256)
    stored_df = spark.range(ROWS)
    increment_df = spark.range(256 * keys_per_word)
    candidates_df, unmatched_df = skew.split_by_bloom_filter(
        stored_df, increment_df, ["id"]
    )
    assert_same_table(candidates_df.union(unmatched_df), stored_df)
    assert unmatched_df.intersect(increment_df).isEmpty()
    assert candidates_df.subtract(increment_df).count() <= most_let_through * ROWS
