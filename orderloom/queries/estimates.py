"""Approximate queries with explicit error bounds."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.columns import CHURN_FEATURES
from orderloom.operators import sketches
from orderloom.operators.churn_features import current_snapshot
from orderloom.queries.inputs import (
    clean_sales_lines,
    sales_log,
    create_warehouse_with_table,
)
from orderloom.sources.schema import STORE_SKETCHES
from orderloom.sources.tables import read_table


def approx_range_active_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct stores per date range from daily sketches, as daily counts are not additive."""
    daily_sketches = sketches.build_daily_store_sketches(
        clean_sales_lines(spark, sf_dir)
    )
    stored_sketches = create_warehouse_with_table(STORE_SKETCHES, daily_sketches).read(
        STORE_SKETCHES
    )
    return sketches.estimate_distinct_stores_by_range(
        stored_sketches, read_table(spark, sf_dir, "dashboard_ranges")
    )


def approx_churn_feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate percentiles of the four churn features, for scaling charts and checking model input."""
    return sketches.feature_quantiles(
        current_snapshot(clean_sales_lines(spark, sf_dir)), CHURN_FEATURES
    )


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy hitters: order ids, stores and SKUs that account for at least 0.1% of the raw log."""
    return sketches.find_heavy_hitters(sales_log(spark, sf_dir))


def approx_raw_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each raw column before ingestion: null, blank and distinct counts and maximum length."""
    return sketches.profile_columns(sales_log(spark, sf_dir))
