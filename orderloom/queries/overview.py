"""KPI queries for the executive overview."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import kpis
from orderloom.queries.inputs import clean_sales_lines, sales_log
from orderloom.queries.shared_sql import DAILY_KPIS_CTE, MAX_ORDER_DATE_SQL, LOG_CTES
from orderloom.sources.tables import read_table

_IN_RANGE = "(start_date IS NULL OR end_date IS NULL OR order_date BETWEEN start_date AND end_date)"


def executive_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return revenue and orders per selected date range, with active stores and data-quality metrics."""
    date_ranges = read_table(spark, sf_dir, "dashboard_ranges")
    return kpis.executive_overview(
        clean_sales_lines(spark, sf_dir), sales_log(spark, sf_dir), date_ranges
    )


EXECUTIVE_OVERVIEW_SQL = f"""
WITH {LOG_CTES}
SELECT range_id, coalesce(sum(revenue), 0) AS revenue, count(order_id) AS orders,
       (SELECT count(DISTINCT store_id) FROM clean WHERE {MAX_ORDER_DATE_SQL} - order_date < 30)
           AS active_stores,
       (SELECT count(*) FROM clean) AS clean_rows,
       (SELECT count(rejection_reason) FROM judged) AS quarantined_rows,
       (SELECT avg((rejection_reason IS NULL)::INT) FROM judged) AS clean_share
FROM dashboard_ranges LEFT JOIN clean ON {_IN_RANGE}
GROUP BY range_id"""


def rolling_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily KPIs per selected date range, with a seven-day moving average of revenue."""
    date_ranges = read_table(spark, sf_dir, "dashboard_ranges")
    return kpis.rolling_revenue(
        kpis.daily_kpis(clean_sales_lines(spark, sf_dir)), date_ranges
    )


ROLLING_REVENUE_SQL = f"""
WITH {LOG_CTES}, {DAILY_KPIS_CTE}
SELECT range_id, daily.*,
       avg(revenue) OVER (PARTITION BY range_id ORDER BY order_date ROWS 6 PRECEDING)
           AS revenue_7d_avg
FROM dashboard_ranges JOIN daily ON {_IN_RANGE}"""


def date_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest and latest sales dates."""
    return kpis.date_bounds(clean_sales_lines(spark, sf_dir))


DATE_BOUNDS_SQL = f"""
WITH {LOG_CTES} SELECT min(order_date) AS first_date, max(order_date) AS last_date FROM clean"""


def top_skus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten SKUs by all-time revenue."""
    return kpis.top_by_revenue(clean_sales_lines(spark, sf_dir), "sku")


TOP_SKUS_SQL = f"""
WITH {LOG_CTES}
SELECT (rank() OVER (ORDER BY sum(revenue) DESC, sku))::INT AS place, sku, sum(revenue) AS revenue
FROM clean GROUP BY sku QUALIFY place <= 10"""


def active_stores_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct stores with an order in the trailing 30-day window ending on each sales date."""
    return kpis.active_stores_by_day(clean_sales_lines(spark, sf_dir))


ACTIVE_STORES_BY_DAY_SQL = f"""
WITH {LOG_CTES}, visits AS (SELECT DISTINCT order_date AS visited, store_id FROM clean)
SELECT order_date, count(DISTINCT store_id) AS active_stores_30d
FROM (SELECT DISTINCT order_date FROM clean)
JOIN visits ON visited BETWEEN order_date - 29 AND order_date
GROUP BY order_date"""
