"""Queries for late-arriving records, delivered after the sales log was closed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.columns import (
    CALENDAR_FEATURES,
    DEMAND_KEY,
    LINE_COLUMNS,
    POSITION_COLUMNS,
)
from orderloom.operators import churn_features, quality
from orderloom.operators.cleansing import clean_lines
from orderloom.operators.positions import is_from_log, union_log_and_deliveries
from orderloom.operators.skew import build_key_prefilter
from orderloom.plans import gold
from orderloom.plans.silver import merge_increment
from orderloom.queries.inputs import create_cleansed_warehouse, late_records, sales_log
from orderloom.queries.shared_sql import (
    DAILY_KPIS_CTE,
    DEMAND_CTE,
    COMBINED_LOG_CTES,
    MAX_ORDER_DATE_SQL,
    LOG_CTES,
)
from orderloom.runtime import materialize
from orderloom.sources.schema import CHURN_SCORING, DEMAND, SILVER, STORED_KPIS
from orderloom.sources.tables import read_table
from orderloom.streaming.replay import consecutive_pieces


def _combined_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    return union_log_and_deliveries(
        sales_log(spark, sf_dir), read_table(spark, sf_dir, "late_sales")
    )


def _increments(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return consecutive_pieces(late_records(spark, sf_dir), F.col("_segment"))


def _merged_silver(
    spark: SparkSession, sf_dir: str, increments: list[DataFrame]
) -> DataFrame:
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    for increment in increments:
        merge_increment(warehouse, increment)
    return warehouse.scan(SILVER).select(
        *LINE_COLUMNS, F.col("_source").alias("delivery_id")
    )


def merge_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the deliveries into silver in two increments, keeping the first record per order id."""
    return _merged_silver(spark, sf_dir, _increments(spark, sf_dir))


MERGED_SILVER_SQL = f"""
WITH {COMBINED_LOG_CTES}
SELECT order_id, order_date, store_id, sku, quantity, unit_price, revenue, delivery_id
FROM clean_grown"""


def merge_overtaken_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the deliveries out of order, newer half first, as can happen after an outage.

    Previously accepted lines are superseded by records with the same id and an earlier position,
    so the resulting silver table matches ``merge_deliveries``.
    """
    return _merged_silver(spark, sf_dir, _increments(spark, sf_dir)[::-1])


def delivery_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report accepted, duplicate and invalid record counts and arrival delay for each delivery."""
    return quality.delivery_quality(_combined_log(spark, sf_dir))


DELIVERY_QUALITY_SQL = f"""
WITH {LOG_CTES}, {COMBINED_LOG_CTES}
SELECT delivery_id AS batch_id, count(*) AS records,
       count(*) FILTER (rejection_reason IS NULL) AS clean_lines,
       count(*) FILTER (rejection_reason = 'duplicate_order_id') AS duplicates,
       count(*) FILTER (rejection_reason <> 'duplicate_order_id') AS invalid,
       count(*) FILTER (rejection_reason IS NULL AND order_date <= {MAX_ORDER_DATE_SQL}) AS backdated_lines,
       max(make_timestamp(epoch_us(ingested_at))::DATE - order_date)
           FILTER (rejection_reason IS NULL) AS max_delay_days
FROM judged_grown WHERE delivery_id IS NOT NULL GROUP BY delivery_id"""


def upsert_daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries into the daily KPI table and label each date with its change type."""
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    gold.update_daily_kpis(warehouse)
    before_columns = (
        F.col(name).alias(f"{name}_before") for name in ("orders", "revenue")
    )
    kpis_before = materialize(
        warehouse.read(STORED_KPIS).select("order_date", *before_columns)
    )

    merge_increment(warehouse, late_records(spark, sf_dir))
    gold.update_daily_kpis(warehouse)
    change_kind = (
        F.when(F.col("orders_before").isNull(), "inserted")
        .when(F.col("orders") > F.col("orders_before"), "updated")
        .otherwise("unchanged")
    )
    return (
        warehouse.read(STORED_KPIS)
        .join(kpis_before, "order_date", "left")
        .select(
            *STORED_KPIS.columns, change_kind.alias("change_kind"), "revenue_before"
        )
    )


UPSERTED_KPIS_SQL = f"""
WITH {LOG_CTES}, {DAILY_KPIS_CTE}, {COMBINED_LOG_CTES}
SELECT order_date, sum(grown.revenue) AS revenue, count(*) AS orders,
       sum(quantity)::BIGINT AS units, count(DISTINCT store_id) AS active_stores,
       CASE count(delivery_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS change_kind,
       any_value(daily.revenue) AS revenue_before
FROM clean_grown grown LEFT JOIN daily USING (order_date) GROUP BY order_date"""


def upsert_demand_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries into the demand table and return the rows that changed."""
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    gold.update_demand(warehouse)
    merge_increment(warehouse, late_records(spark, sf_dir))

    join_keys = list(DEMAND_KEY)
    changed_keys = warehouse.scan_loads(SILVER, 1, 2).select(join_keys).distinct()
    prefilter = build_key_prefilter(changed_keys, join_keys)
    existing = prefilter(warehouse.read(DEMAND)).select(
        *join_keys, F.col("units").alias("units_before")
    )
    demand_before = materialize(
        changed_keys.join(existing, join_keys, "left"), packed=True
    )

    gold.update_demand(warehouse)
    changed_rows = prefilter(warehouse.read(DEMAND)).join(demand_before, join_keys)
    return changed_rows.select(*join_keys, "units", "units_before", *CALENDAR_FEATURES)


UPSERTED_DEMAND_SQL = f"""
WITH {LOG_CTES}, {DEMAND_CTE}, {COMBINED_LOG_CTES}
SELECT order_date, store_id, sku, sum(quantity)::BIGINT AS units,
       any_value(demand.units) AS units_before, isodow(order_date) % 7 AS day_of_week,
       extract(day FROM order_date) AS day_of_month, extract(month FROM order_date) AS month
FROM clean_grown LEFT JOIN demand USING (order_date, store_id, sku)
GROUP BY order_date, store_id, sku HAVING count(delivery_id) > 0"""


def upsert_churn_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the deliveries into each store's churn features without rescanning its history."""
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    gold.update_churn_scoring(warehouse)
    merge_increment(warehouse, late_records(spark, sf_dir))
    gold.update_churn_scoring(warehouse)
    return warehouse.read(CHURN_SCORING)


UPSERTED_CHURN_SCORING_SQL = f"""
WITH {COMBINED_LOG_CTES}
SELECT store_id, max(max(order_date)) OVER () AS "asof", count(*) AS order_count,
       sum(revenue) AS lifetime_spend, avg(revenue) AS avg_basket_size,
       "asof" - max(order_date) AS days_since_last_order
FROM clean_grown GROUP BY store_id"""


def late_churn_label_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stores whose churn training rows were wrong or missing because of late-arriving orders."""
    lines = clean_lines(_combined_log(spark, sf_dir), POSITION_COLUMNS)
    return churn_features.find_label_changes(lines, on_time=is_from_log())


def _churn_labels_sql(table_name: str) -> str:
    return f"""(
    SELECT store_id, ({MAX_ORDER_DATE_SQL} - max(order_date) >= 45)::INT AS churned,
           count(*) FILTER ({MAX_ORDER_DATE_SQL} - order_date >= 45) AS orders
    FROM {table_name} WHERE order_date <= {MAX_ORDER_DATE_SQL} GROUP BY store_id HAVING orders > 0
)"""


LABEL_CHANGES_SQL = f"""
WITH {LOG_CTES}, {COMBINED_LOG_CTES}
SELECT store_id, {MAX_ORDER_DATE_SQL} - 45 AS "asof", old.churned AS churned_before,
       new.churned AS churned_after, old.orders AS order_count_before,
       new.orders AS order_count_after
FROM {_churn_labels_sql("clean_grown")} new LEFT JOIN {_churn_labels_sql("clean")} old USING (store_id)
WHERE (old.churned, old.orders) IS DISTINCT FROM (new.churned, new.orders)"""
