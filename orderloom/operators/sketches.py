"""Approximate aggregates from bounded-size sketches, where exact results would shuffle every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import SALES_COLUMNS
from orderloom.functions.aggregates import build_struct_array, sum_or_zero
from orderloom.functions.text import trim_spaces
from orderloom.operators.cleansing import typed
from orderloom.operators.date_ranges import join_ranges

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_BITS = 14

MERGE_GROUPS = 512


def _merge_salt() -> Column:
    """Return a salt for two-stage merging, so that no task receives a sketch from every input task."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def build_daily_store_sketches(order_lines: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of store ids per order date."""
    return order_lines.groupBy("order_date").agg(
        F.hll_sketch_agg("store_id", HLL_BITS).alias("stores")
    )


def estimate_distinct_stores_by_range(
    sketches: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return the exact number of sales days and the estimated distinct stores per date range."""
    return (
        join_ranges(ranges, sketches, "left")
        .groupBy("range_id")
        .agg(
            F.count("order_date").alias("sales_days"),
            F.hll_sketch_estimate(F.hll_union_agg("stores")).alias("approx_stores"),
        )
    )


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate each store feature's percentiles within 0.05% rank error. Empty input yields no rows."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summaries = build_struct_array(
        {
            "feature": name,
            "values": F.percentile_approx(
                F.col(name).cast("double"), probabilities, 2_000
            ),
        }
        for name in features
    )
    return (
        df.agg(F.count("*").alias("stores"), summaries.alias("summaries"))
        .select("stores", F.inline("summaries"))
        .select(
            "feature", "stores", F.posexplode("values").alias("index", "approx_value")
        )
        .withColumn("pct", F.get(F.lit(list(percentiles)), "index"))
        .select("feature", "pct", "stores", "approx_value")
    )


def find_heavy_hitters(
    raw_df: DataFrame,
    keys: Sequence[str] = ("order_id", "store_id", "sku"),
    min_support: float = 0.001,
) -> DataFrame:
    """Estimate counts for normalised values whose share of raw records is at least ``min_support``.

    A frequent-items sketch never undercounts. At this size, it overcounts by less than half of
    ``min_support``, so no value below half that threshold is reported.
    """
    max_items_tracked = F.lit(round(10 / min_support))
    key_values = build_struct_array(
        {"key_name": key, "key_value": F.coalesce(typed(key), F.lit(""))}
        for key in keys
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        raw_df.select(_merge_salt(), *keys)
        .select("merge_group", F.inline(key_values))
        .groupBy("key_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key_value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("records"),
        )
        .groupBy("key_name")
        .agg(
            F.call_function(
                "approx_top_k_estimate", merged_sketch, F.lit(round(2 / min_support))
            ).alias("top"),
            F.sum("records").alias("total_records"),
        )
        .select(
            "key_name",
            F.inline("top").alias("key_value", "approx_records"),
            "total_records",
        )
        .filter(F.col("key_value") != "")
        .filter(F.col("approx_records") / F.col("total_records") >= min_support)
    )


def profile_columns(
    raw_df: DataFrame, columns: Sequence[str] = SALES_COLUMNS
) -> DataFrame:
    """Profile string columns: exact null count, blank count and max length, plus estimated cardinality."""

    def build_partial_profile(name: str) -> Column:
        column = F.col(name)
        # Hash the values first, because the sketch ignores empty strings.
        value_hash = F.when(column.isNotNull(), F.xxhash64(column))
        return F.struct(
            F.count("*").alias("records"),
            F.count_if(column.isNull()).alias("nulls"),
            F.count_if(trim_spaces(column) == "").alias("blanks"),
            F.max(F.length(column)).cast("long").alias("longest"),
            F.hll_sketch_agg(value_hash, HLL_BITS).alias("sketch"),
        ).alias(name)

    profiles = build_struct_array(
        {
            "column_name": name,
            "records": sum_or_zero(F.col(name)["records"]),
            "null_values": sum_or_zero(F.col(name)["nulls"]),
            "blank_values": sum_or_zero(F.col(name)["blanks"]),
            "max_length": F.max(F.col(name)["longest"]),
            "approx_distinct": F.hll_sketch_estimate(
                F.hll_union_agg(F.col(name)["sketch"])
            ),
        }
        for name in columns
    )
    return (
        raw_df.groupBy(_merge_salt())
        .agg(*map(build_partial_profile, columns))
        .agg(profiles.alias("profiles"))
        .select(F.inline("profiles"))
    )
