"""Warehouse maintenance queries: table availability, load history and compaction."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_date
from orderloom.operators.positions import add_log_position
from orderloom.plans import compaction, refresh
from orderloom.plans.loads import build_load_report
from orderloom.plans.silver import merge_increment
from orderloom.queries.inputs import (
    create_cleansed_warehouse,
    late_records,
    create_empty_warehouse,
    sales_log,
)
from orderloom.queries.shared_sql import COMBINED_LOG_CTES, LOG_CTES, table_sizes_cte
from orderloom.runtime import create_literal_df, materialize
from orderloom.sources.schema import BRONZE, QUARANTINE, SILVER
from orderloom.sources.warehouse import Warehouse
from orderloom.sql.console import SqlConsole
from orderloom.sql.statements import TABLE_TOTALS


def _arrival_week(segment: Column) -> Column:
    arrival_date = utc_date(F.timestamp_micros(segment))
    return F.date_sub(arrival_date, F.weekday(arrival_date))


def _create_warehouse_with_weekly_loads(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse from the log, then merge one incremental load per week of deliveries."""
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    deliveries = late_records(spark, sf_dir)
    arrival_week = _arrival_week(F.col("_segment"))
    for week_start in deliveries.agg(F.sort_array(F.collect_set(arrival_week))).first()[
        0
    ]:
        merge_increment(warehouse, deliveries.filter(arrival_week == week_start))
    return warehouse


def query_live_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Query row counts and totals by table name after a refresh, a merge and a new session."""
    warehouse = create_empty_warehouse(spark)
    totals = []

    def collect_totals(stage: str, console: SqlConsole) -> None:
        totals.extend((stage, *row) for row in console.run(TABLE_TOTALS).collect())

    refresh.rebuild_tables(warehouse, add_log_position(sales_log(spark, sf_dir)))
    console = SqlConsole(warehouse)
    collect_totals("refreshed", console)
    refresh.extend(warehouse, late_records(spark, sf_dir))
    collect_totals("merged", console)
    collect_totals("reopened", SqlConsole.open(spark.newSession(), warehouse.location))
    schema = "stage string, table_name string, row_count long, total long"
    return create_literal_df(spark, totals, schema)


def _table_totals_sql(stages: list[str], suffix: str = "") -> str:
    clean_cte = f"clean{suffix}"
    return f"""
SELECT unnest({stages}) AS stage, table_name, row_count, CASE
    WHEN table_name IN ('silver_sales', 'gold_demand_features')
        THEN (SELECT coalesce(sum(quantity), 0)::BIGINT FROM {clean_cte})
    WHEN table_name IN ('gold_daily_kpis', 'gold_churn_scoring') THEN (SELECT count(*) FROM {clean_cte})
    WHEN table_name = 'gold_churn_features' THEN (
        SELECT count(*) FROM (SELECT max(order_date) AS seen FROM {clean_cte} GROUP BY store_id)
        WHERE seen + 45 <= (SELECT max(order_date) FROM {clean_cte}))
    END AS total
FROM sizes{suffix}"""


LIVE_TABLE_TOTALS_SQL = f"""
WITH {LOG_CTES}, {COMBINED_LOG_CTES}, {table_sizes_cte()}, {table_sizes_cte("_grown")}
{_table_totals_sql(["refreshed"])} UNION ALL {_table_totals_sql(["merged", "reopened"], "_grown")}"""


def load_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audit trail of the initial load and each weekly load, numbered from 1."""
    first_arrival = F.when(F.col("load_no") > 0, F.col("first_position._segment"))
    return build_load_report(_create_warehouse_with_weekly_loads(spark, sf_dir)).select(
        (F.col("load_no") + 1).cast("long").alias("load_no"),
        _arrival_week(first_arrival).alias("week_start"),
        "records",
        "clean_lines",
        "quarantined",
        "duplicates",
        "silver_rows",
        F.col("_ingested_at").alias("loaded_at"),
    )


# Covers every audit trail column except the load timestamp.
LOAD_COUNTS_SQL = f"""
WITH {COMBINED_LOG_CTES},
loads AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(ingested_at)))::DATE AS week_start,
           count(line_no) AS records, count(rejection_reason) AS quarantined,
           count(*) FILTER (rejection_reason = 'duplicate_order_id') AS duplicates
    FROM (FROM judged_grown UNION ALL BY NAME SELECT NULL AS line_no) GROUP BY ALL
)
SELECT row_number() OVER in_order AS load_no, week_start, records,
       records - quarantined AS clean_lines, quarantined, duplicates,
       (sum(records - quarantined) OVER in_order)::BIGINT AS silver_rows
FROM loads WINDOW in_order AS (ORDER BY week_start NULLS FIRST)"""


def compact_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row and file counts of bronze, silver and quarantine before and after compaction."""
    warehouse = _create_warehouse_with_weekly_loads(spark, sf_dir)

    def compute_table_stats(stage: str) -> DataFrame:
        file_count = F.count_distinct("_metadata.file_path")
        tables = (BRONZE, SILVER, QUARANTINE)
        totals = (
            refresh.table_totals(warehouse, table, file_count) for table in tables
        )
        columns = "table_name", f"rows_{stage}", "units", f"files_{stage}"
        return materialize(reduce(DataFrame.union, totals).toDF(*columns))

    stats_before = compute_table_stats("before").drop("units")
    compaction.compact_warehouse(spark, warehouse.location)
    return stats_before.join(compute_table_stats("after"), "table_name").select(
        "table_name",
        "rows_before",
        "rows_after",
        "units",
        "files_before",
        "files_after",
    )


# Covers every compaction report column except the file counts.
COMPACTED_ROWS_SQL = f"""
WITH {COMBINED_LOG_CTES}
SELECT 'bronze_sales' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
       NULL::BIGINT AS units
FROM judged_grown
UNION ALL
SELECT 'silver_sales', count(*), count(*), coalesce(sum(quantity), 0)::BIGINT FROM clean_grown
UNION ALL
SELECT 'silver_quarantine', count(*), count(*), coalesce(sum(quantity), 0)::BIGINT
FROM judged_grown WHERE rejection_reason IS NOT NULL"""
