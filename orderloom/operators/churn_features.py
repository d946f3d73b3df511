"""Point-in-time store features and churn labels.

A snapshot computes each store's features from its lines up to and including an ``asof`` date.
Labels use only the days after that date, which prevents target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.aggregates import build_struct_array
from orderloom.functions.dates import days_between
from orderloom.operators.kpis import latest_date
from orderloom.runtime import materialize

# A store has churned when it places no order for this many days.
CHURN_WINDOW_DAYS = 45


def _build_order_activity(lines: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Return dated order counts and revenue, with ``previous`` totals on their last order date."""
    activity = lines.select(
        "store_id", F.lit(1).alias("orders"), "revenue", "order_date"
    )
    if previous is None:
        return activity
    last_order = F.date_sub("asof", F.col("days_since_last_order").cast("int"))
    return activity.union(
        previous.select("store_id", "order_count", "lifetime_spend", last_order)
    )


def _order_aggregates(condition: Column) -> dict[str, Column]:
    return {
        "order_count": F.sum(F.when(condition, F.col("orders"))),
        "lifetime_spend": F.sum(F.when(condition, F.col("revenue"))),
        "last_order": F.max(F.when(condition, F.col("order_date"))),
    }


def _derive_features(totals: DataFrame, *extra_cols: str) -> DataFrame:
    return totals.select(
        "store_id",
        "asof",
        "order_count",
        "lifetime_spend",
        F.try_divide("lifetime_spend", "order_count").alias("avg_basket_size"),
        days_between(F.col("last_order"), F.col("asof")).alias("days_since_last_order"),
        *extra_cols,
    )


def current_snapshot(lines: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Compute each store's features as of the latest date, for live scoring.

    For an incremental update, pass an earlier snapshot as ``previous`` and only the new ``lines``.
    The totals are materialized, so the result can safely overwrite the source of ``previous``.
    """
    agg_exprs = (
        expr.alias(name) for name, expr in _order_aggregates(F.lit(True)).items()
    )
    totals = materialize(
        _build_order_activity(lines, previous).groupBy("store_id").agg(*agg_exprs)
    )
    return _derive_features(
        totals.withColumn("asof", latest_date(totals, "last_order"))
    )


def labelled_snapshots(
    lines: DataFrame,
    window_days: int = CHURN_WINDOW_DAYS,
    count: int = 1,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Build labelled training snapshots at ``count`` cutoffs, stepping back one window at a time.

    The first cutoff is one window before the latest date. A store has ``churned`` if it has no
    lines in the window after the cutoff; stores first seen after a cutoff are excluded from that
    snapshot. All cutoffs are computed in a single aggregation by store. If ``previous`` is given,
    it must be a snapshot from no later than the earliest cutoff, and ``lines`` should contain only
    the lines it does not cover.
    """
    age_days = F.datediff("latest", "order_date")
    snapshots = build_struct_array(
        {
            "asof": F.date_sub("latest", cutoff),
            **_order_aggregates(age_days >= cutoff),
            "churned": (
                F.count_if(age_days.between(cutoff - window_days, cutoff - 1)) == 0
            ).cast("int"),
        }
        for cutoff in (window_days * step for step in range(1, count + 1))
    )
    totals = (
        _build_order_activity(lines, previous)
        .withColumn("latest", latest_date(lines))
        .groupBy("store_id", "latest")
        .agg(snapshots.alias("snapshots"))
        .select("store_id", F.inline("snapshots"))
    )
    return _derive_features(totals.filter(F.col("order_count") > 0), "churned")


def compute_churn_rate_by_window(
    lines: DataFrame, windows: Sequence[int] = (15, 30, 45, 60, 90)
) -> DataFrame:
    """Compute the store churn rate for each candidate window length."""
    order_spans = materialize(
        lines.groupBy("store_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .drop("store_id")
    )

    def build_churn_metrics(window_days: int) -> dict[str, Column | int]:
        asof = F.date_sub("latest", window_days)
        store_count = F.count_if(F.col("first_order") <= asof)
        churned_count = F.count_if(F.col("last_order") <= asof)
        return {
            "window_days": window_days,
            "asof": F.max(asof),
            "stores": store_count,
            "churned_stores": churned_count,
            "churn_rate": F.try_divide(churned_count, store_count),
        }

    return (
        order_spans.withColumn("latest", latest_date(order_spans, "last_order"))
        .agg(build_struct_array(map(build_churn_metrics, windows)).alias("rates"))
        .select(F.inline("rates"))
    )


def find_label_changes(
    lines: DataFrame, on_time: Column, window_days: int = CHURN_WINDOW_DAYS
) -> DataFrame:
    """Find stores whose churn label or order count changes when late-arriving lines are included.

    The cutoff is derived from the ``on_time`` lines only. Late lines dated after the latest on-time
    date are ignored, so both versions cover the same period.
    """
    age_days = F.datediff("latest", "order_date")

    def build_label_aggregates(suffix: str, condition: Column) -> list[Column]:
        order_count = F.count_if(condition & (age_days >= window_days))
        churned = (
            F.count_if(condition & age_days.between(0, window_days - 1)) == 0
        ).cast("int")
        return [
            F.when(order_count > 0, churned).alias(f"churned_{suffix}"),
            F.when(order_count > 0, order_count).alias(f"order_count_{suffix}"),
        ]

    def has_changed(metric: str) -> Column:
        return ~F.col(f"{metric}_before").eqNullSafe(F.col(f"{metric}_after"))

    return (
        lines.withColumn(
            "latest", lines.agg(F.max(F.when(on_time, F.col("order_date")))).scalar()
        )
        .groupBy("store_id", "latest")
        .agg(
            *build_label_aggregates("before", on_time),
            *build_label_aggregates("after", F.lit(True)),
        )
        .filter(has_changed("churned") | has_changed("order_count"))
        .select(
            "store_id",
            F.date_sub("latest", window_days).alias("asof"),
            "churned_before",
            "churned_after",
            "order_count_before",
            "order_count_after",
        )
    )
