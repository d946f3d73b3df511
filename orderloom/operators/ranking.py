"""Exact row numbering without moving a whole table or a large group into one partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import find_hot_keys, build_duplicate_splitter
from orderloom.runtime import materialize

SortOrder = Sequence[str | Column]


def range_partition_and_sort(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding a partition id (``_slice``) and row id (``_row``).

    Row ids are consecutive within each partition. The result is materialised because Spark samples
    the partition boundaries, and every consumer must see the same ones.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_columns))


def add_row_number(
    df: DataFrame, order: SortOrder, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``name``, either globally or ``within`` a few large groups.

    Each sorted partition is offset by the row count of the preceding partitions. The offset table
    has at most one row per partition plus one per group. ``order`` should have no ties.
    """
    sorted_df = range_partition_and_sort(df, [*within, *order]).withColumn(
        "_run", F.struct("_slice", *within)
    )
    run_stats = sorted_df.groupBy("_run").agg(
        F.count("*").alias("size"), F.max("_row").alias("last_row")
    )
    window = Window.partitionBy(*(f"_run.{key}" for key in within)).orderBy(
        "_run._slice"
    )
    offsets = run_stats.select(
        "_run", (F.sum("size").over(window) - F.col("last_row")).alias("_shift")
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_run")
        .withColumn(name, F.col("_row") + F.col("_shift"))
        .drop("_run", "_slice", "_row", "_shift")
    )


def get_top_rows(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, ranked in a leading ``place`` column, without a full sort."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(rank.alias("place"), "*")


def get_first_row_per_key(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Return the first row by ``order`` for each non-null ``key``.

    Spark applies the limit on both sides of the shuffle, so each input task emits one row per
    key, however often the key occurs.
    """
    # Leading with the hash lets the sort compare numbers instead of ids with a common prefix.
    window = Window.partitionBy(F.xxhash64(key), key).orderBy(*order)
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("_occurrence", F.row_number().over(window))
        .filter(F.col("_occurrence") == 1)
        .drop("_occurrence")
    )


def number_occurrences(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per ``key`` as ``name``. The number is null for null keys.

    ``earlier`` holds the key of every row that precedes ``df``; numbering continues from those
    rows. Regular keys need one shuffle. Hot keys, such as a placeholder id, are range-partitioned,
    and null keys are salted to avoid skew.
    """
    is_hot = find_hot_keys(df, [key], with_nulls=False)
    if is_hot is None:
        return _add_row_number_for_regular_keys(df, key, order, name, earlier)
    earlier_hot_df = None if earlier is None else earlier.filter(is_hot)
    hot_df = _add_row_number_for_hot_keys(
        df.filter(is_hot), key, order, name, earlier_hot_df
    )
    return _add_row_number_for_regular_keys(
        df.filter(~is_hot), key, order, name, earlier
    ).unionByName(hot_df)


def number_rare_repeats(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str,
    earlier: DataFrame | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``number_occurrences`` to a large stored input, shuffling only candidate duplicates.

    The input is read three times. Rows known to be unique keep their partition and order.
    ``prepare`` computes expensive non-key columns after the candidates have been split off.
    """
    split = build_duplicate_splitter([df] if earlier is None else [df, earlier], key)
    candidates_df, unique_df = map(prepare, split(df))
    if earlier is not None:
        earlier = materialize(split(earlier.select(key))[0])
    numbered_df = number_occurrences(
        materialize(candidates_df, packed=True), key, order, name, earlier
    )
    first_occurrence = F.when(F.isnotnull(key), F.lit(1).cast("long"))
    return materialize(numbered_df, packed=True).unionByName(
        unique_df.withColumn(name, first_occurrence)
    )


def _add_row_number_for_regular_keys(
    df: DataFrame, key: str, order: Sequence[str], name: str, earlier: DataFrame | None
) -> DataFrame:
    has_key = F.col(key).isNotNull()
    bucketed_df = df.withColumn(
        "_bucket", F.when(has_key, F.xxhash64(key)).otherwise(F.xxhash64(*order))
    )
    row_number = F.row_number().over(Window.partitionBy("_bucket", key).orderBy(*order))
    bucketed_df = bucketed_df.withColumn(name, F.when(has_key, row_number.cast("long")))
    if earlier is not None:
        prior_counts = earlier.groupBy(F.xxhash64(key).alias("_bucket"), key).agg(
            _prior_row_count()
        )
        bucketed_df = _offset_row_numbers(
            bucketed_df.join(prior_counts, ["_bucket", key], "left"), name
        )
    return bucketed_df.drop("_bucket")


def _add_row_number_for_hot_keys(
    df: DataFrame, key: str, order: Sequence[str], name: str, earlier: DataFrame | None
) -> DataFrame:
    numbered_df = add_row_number(df, order, name, within=[key])
    if earlier is None:
        return numbered_df
    prior_counts = earlier.groupBy(key).agg(_prior_row_count())
    return _offset_row_numbers(
        numbered_df.join(F.broadcast(prior_counts), key, "left"), name
    )


def _prior_row_count() -> Column:
    return F.count("*").alias("_earlier")


def _offset_row_numbers(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.col(name) + F.coalesce("_earlier", F.lit(0))).drop(
        "_earlier"
    )
