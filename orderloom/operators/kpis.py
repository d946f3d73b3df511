"""Sales KPIs computed from clean lines.

Each clean line is one order, so order counts are row counts. Trailing windows always end on the
latest date in the data, not the current date.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.aggregates import sum_or_zero
from orderloom.operators.date_ranges import join_ranges
from orderloom.operators.ranking import get_top_rows
from orderloom.runtime import materialize

ACTIVE_DAYS = 30


def _additive_metrics() -> list[Column]:
    return [
        F.sum("revenue").alias("revenue"),
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
    ]


def daily_kpis(lines: DataFrame) -> DataFrame:
    """Aggregate revenue, orders, units and distinct stores for each date with sales."""
    active_stores = F.count_distinct("store_id").alias("active_stores")
    return lines.groupBy("order_date").agg(*_additive_metrics(), active_stores)


def add_to_daily_kpis(
    kpis: DataFrame, new_lines: DataFrame, old_lines: DataFrame
) -> DataFrame:
    """Incrementally merge ``new_lines`` into the daily KPIs computed from ``old_lines``.

    Distinct store counts are not additive, so a store is added to a date only if it has no existing
    line on that date. ``old_lines`` is read only for this check.
    """
    join_keys = ["order_date", "store_id"]
    existing_keys = (
        old_lines.select(*join_keys).distinct().withColumn("counted", F.lit(True))
    )
    increments = (
        new_lines.groupBy(*join_keys)
        .agg(*_additive_metrics())
        .join(existing_keys, join_keys, "left")
        .withColumn("active_stores", F.col("counted").isNull().cast("long"))
    )
    metrics = [F.sum(name).alias(name) for name in kpis.columns if name != "order_date"]
    return (
        kpis.unionByName(increments.select(*kpis.columns))
        .groupBy("order_date")
        .agg(*metrics)
    )


def date_bounds(lines: DataFrame) -> DataFrame:
    """Return a single row with the earliest and latest sales dates."""
    order_date = F.col("order_date")
    return lines.agg(
        F.min(order_date).alias("first_date"), F.max(order_date).alias("last_date")
    )


def latest_date(df: DataFrame, column: str = "order_date") -> Column:
    """Return the latest date in ``df`` as a scalar subquery, for use in any expression."""
    return df.agg(F.max(column)).scalar()


def filter_trailing_days(df: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Filter to the trailing ``days`` calendar days, ending on the latest date."""
    return df.filter(F.col("order_date") > F.date_sub(latest_date(df), days))


def active_stores_by_day(lines: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Compute the exact distinct store count over the trailing ``days`` for each sales date.

    Dates are bucketed into blocks of ``days``. Within a block, a store is active until its last
    order from the previous block leaves the window, and again from its first order in the current
    block. These two offsets fully determine its activity in the block, so stores are pre-aggregated
    by offset pair before exploding to individual days.
    """
    epoch_day = F.unix_date("order_date")
    bucketed = lines.withColumns(
        {"block": F.floor(epoch_day / days), "offset": F.pmod(epoch_day, F.lit(days))}
    )
    is_previous_block = F.col("blocks_ahead") == 1
    offset = F.col("offset")
    activity_patterns = (
        bucketed.withColumn("blocks_ahead", F.explode(F.lit([0, 1])))
        .groupBy("store_id", (F.col("block") + F.col("blocks_ahead")).alias("block"))
        .agg(
            F.max(F.when(is_previous_block, offset)).alias("expires"),
            F.min(F.when(~is_previous_block, offset)).alias("resumes"),
        )
        .groupBy("block", "expires", "resumes")
        .agg(F.count("*").alias("stores"))
    )
    active_counts = (
        activity_patterns.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .filter((offset < F.col("expires")) | (offset >= F.col("resumes")))
        .groupBy("block", "offset")
        .agg(F.sum("stores").alias(f"active_stores_{days}d"))
    )
    sales_dates = bucketed.select("order_date", "block", "offset").distinct()
    return sales_dates.join(active_counts, ["block", "offset"]).drop("block", "offset")


def period_totals(kpis: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sum revenue and orders per date range, returning 0 for ranges with no sales."""
    return (
        join_ranges(ranges, kpis, "left")
        .groupBy("range_id")
        .agg(
            sum_or_zero("revenue").alias("revenue"),
            sum_or_zero("orders").alias("orders"),
        )
    )


def executive_overview(
    lines: DataFrame, records: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Compute summary KPIs for each date range from all ``records`` and the clean ``lines``.

    Only revenue and orders are filtered by range. Active stores and data quality use the whole log.
    """
    daily_totals = materialize(_aggregate_sales_and_last_orders(lines))
    clean_count = daily_totals.agg(sum_or_zero("orders")).scalar()
    total_count = records.agg(F.count("*")).scalar()
    return period_totals(daily_totals, ranges).withColumns(
        {
            "active_stores": filter_trailing_days(daily_totals)
            .agg(sum_or_zero("stores_last_seen"))
            .scalar(),
            "clean_rows": clean_count,
            "quarantined_rows": total_count - clean_count,
            "clean_share": F.try_divide(clean_count, total_count),
        }
    )


def _aggregate_sales_and_last_orders(lines: DataFrame) -> DataFrame:
    """Compute daily revenue, daily orders and store counts by last order date in a single pass.

    Each store has exactly one last order date, so these counts are additive, unlike daily active
    store counts.
    """
    is_store_group = F.grouping("store_id") == 0
    metrics = {
        "revenue": F.when(~is_store_group, F.sum("revenue")),
        "orders": F.when(~is_store_group, F.count("*")),
        "stores_last_seen": is_store_group.cast("long"),
    }
    return (
        lines.withColumn("day", F.col("order_date"))
        .groupingSets([["day"], ["store_id"]], "day", "store_id")
        .agg(
            F.max("order_date").alias("order_date"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .groupBy("order_date")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def rolling_revenue(
    kpis: DataFrame, ranges: DataFrame, window_size: int = 7
) -> DataFrame:
    """Return daily KPIs per range with a moving average of revenue over ``window_size`` sales days.

    Days without sales are skipped rather than counted as 0, and the window resets at the start of
    each range. A range has at most one row per calendar day.
    """
    window = (
        Window.partitionBy("range_id")
        .orderBy("order_date")
        .rowsBetween(1 - window_size, 0)
    )
    moving_avg = F.avg("revenue").over(window)
    return join_ranges(ranges, kpis).withColumn(
        f"revenue_{window_size}d_avg", moving_avg
    )


def top_by_revenue(lines: DataFrame, key: str, limit: int = 10) -> DataFrame:
    """Return the top ``key`` values by all-time revenue, breaking ties by ascending key."""
    totals = lines.groupBy(key).agg(F.sum("revenue").alias("revenue"))
    return get_top_rows(totals, [F.desc("revenue"), key], limit)
