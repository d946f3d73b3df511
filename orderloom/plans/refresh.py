"""Full refreshes, incremental loads and reconciliation reports for a warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.aggregates import sum_or_zero
from orderloom.operators.churn_features import CHURN_WINDOW_DAYS
from orderloom.operators.kpis import daily_kpis
from orderloom.plans.gold import update_gold
from orderloom.plans.loads import land_increment, overwrite_bronze, count_ingested_loads
from orderloom.plans.silver import update_silver
from orderloom.runtime import scratch_scope
from orderloom.sources.csv_log import read_csv_log
from orderloom.sources.schema import (
    BRONZE,
    CHURN_SCORING,
    CORE_TABLES,
    DAILY_KPI_VIEW,
    DEMAND,
    QUARANTINE,
    SILVER,
    Table,
)
from orderloom.sources.warehouse import Warehouse


def refresh_warehouse(
    spark: SparkSession,
    csv_path: str,
    location: str,
    window_days: int = CHURN_WINDOW_DAYS,
    *,
    delimiter: str = ",",
    multi_line: bool = True,
) -> DataFrame:
    """Rebuild the warehouse at ``location`` from a CSV log and return the ``build_refresh_report`` result."""
    warehouse = Warehouse(spark, location)
    with scratch_scope():
        rebuild_tables(
            warehouse, read_csv_log(spark, csv_path, delimiter, multi_line), window_days
        )
    warehouse.publish()
    return build_refresh_report(warehouse)


def rebuild_tables(
    warehouse: Warehouse, records: DataFrame, window_days: int = CHURN_WINDOW_DAYS
) -> None:
    """Rebuild bronze, silver, quarantine and gold from all log records and their source positions."""
    overwrite_bronze(warehouse, records)
    warehouse.set_churn_window(window_days)
    process_pending_loads(warehouse)


def extend(warehouse: Warehouse, records: DataFrame) -> None:
    """Incrementally load records with source positions into all layers, using the stored churn window."""
    land_increment(warehouse, records)
    process_pending_loads(warehouse)


def process_pending_loads(warehouse: Warehouse) -> None:
    """Apply any pending bronze loads to silver, quarantine and gold."""
    if count_ingested_loads(warehouse):
        update_silver(warehouse)
        update_gold(warehouse)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's name (``item``) and ``row_count``."""
    counts = (
        df.select(F.lit(name).alias("item"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def table_totals(
    warehouse: Warehouse, table: Table, *extra_metrics: Column
) -> DataFrame:
    """Return a table's name (``item``), ``row_count`` and, for silver and quarantine, total ``units``."""
    units = (
        sum_or_zero("quantity")
        if table in (SILVER, QUARANTINE)
        else F.lit(None).cast("long")
    )
    metrics = F.count("*").alias("row_count"), units.alias("units"), *extra_metrics
    return warehouse.scan(table).select(F.lit(table.name).alias("item"), *metrics)


def build_refresh_report(warehouse: Warehouse) -> DataFrame:
    """Report row and unit counts per table (section 'table') and per rejection reason ('rejection')."""
    totals_df = reduce(
        DataFrame.union, (table_totals(warehouse, table) for table in CORE_TABLES)
    )
    by_reason = warehouse.scan(QUARANTINE).groupBy("rejection_reason")
    return totals_df.select(F.lit("table").alias("section"), "*").union(
        by_reason.agg(F.count("*"), sum_or_zero("quantity")).select(
            F.lit("rejection"), "*"
        )
    )


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return total orders, units and revenue per layer, with null where a layer lacks the measure.

    In a consistent warehouse, all non-null totals for a measure match.
    """

    def aggregate_layer(
        name: str, df: DataFrame, **measures: Column | str
    ) -> DataFrame:
        totals = {measure: sum_or_zero(value) for measure, value in measures.items()}
        metrics = [
            totals.get(measure, F.lit(None)).cast(dtype).alias(measure)
            for measure, dtype in {
                "orders": "long",
                "units": "long",
                "revenue": "double",
            }.items()
        ]
        return df.select(F.lit(name).alias("layer"), *metrics)

    bronze_df = warehouse.scan(BRONZE).select(F.lit(1).alias("sign"))
    quarantine_df = warehouse.scan(QUARANTINE).select(F.lit(-1).alias("sign"))
    silver_df = warehouse.read(SILVER)
    scoring_df = warehouse.read(CHURN_SCORING)
    layer_totals = [
        aggregate_layer(
            "bronze_less_quarantine", bronze_df.union(quarantine_df), orders="sign"
        ),
        aggregate_layer(
            SILVER.name, silver_df, orders=F.lit(1), units="quantity", revenue="revenue"
        ),
        aggregate_layer(
            DAILY_KPI_VIEW,
            daily_kpis(silver_df),
            orders="orders",
            units="units",
            revenue="revenue",
        ),
        aggregate_layer(DEMAND.name, warehouse.read(DEMAND), units="units"),
        aggregate_layer(
            CHURN_SCORING.name,
            scoring_df,
            orders="order_count",
            revenue="lifetime_spend",
        ),
    ]
    return reduce(DataFrame.unionByName, layer_totals)
