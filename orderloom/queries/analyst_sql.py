"""Warehouse queries run through the read-only SQL console."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries.inputs import create_full_warehouse, create_silver_warehouse
from orderloom.queries.shared_sql import LOG_CTES, table_sizes_cte
from orderloom.sources.tables import read_table
from orderloom.sql import batch, catalog
from orderloom.sql.console import SqlConsole
from orderloom.sql.statements import MONTHLY_SKU_SALES, TOP_STORES


def sql_playground(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the analysts' read-only statements, reject all others, and report each outcome."""
    console = SqlConsole(create_full_warehouse(spark, sf_dir))
    return batch.statement_outcomes(console, read_table(spark, sf_dir, "sql_requests"))


def adhoc_sql(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full result of each read-only analyst statement, one JSON object per row."""
    console = SqlConsole(create_full_warehouse(spark, sf_dir))
    return batch.statement_results(console, read_table(spark, sf_dir, "sql_requests"))


def top_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten stores by all-time revenue (the console's default query)."""
    return SqlConsole(create_silver_warehouse(spark, sf_dir)).run(TOP_STORES)


TOP_STORES_SQL = f"""
WITH {LOG_CTES}
SELECT (rank() OVER (ORDER BY sum(revenue) DESC, store_id))::INT AS place, store_id,
       sum(revenue) AS revenue
FROM clean GROUP BY store_id QUALIFY place <= 10"""


def sql_with_parameters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a parameterized query for monthly sales per SKU in 2024 from lines of ten or more units."""
    console = SqlConsole(create_silver_warehouse(spark, sf_dir))
    return console.run(MONTHLY_SKU_SALES, [date(2024, 1, 1), date(2024, 12, 31), 10])


MONTHLY_SKU_SALES_SQL = f"""
WITH {LOG_CTES}
SELECT make_date(2024, month(order_date), 1) AS month_start, sku, count(*) AS orders,
       sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM clean WHERE year(order_date) = 2024 AND quantity >= 10 GROUP BY ALL"""


def list_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the silver and gold tables and views that analysts can query, with their sizes."""
    return catalog.list_tables(SqlConsole(create_full_warehouse(spark, sf_dir)))


TABLE_LIST_SQL = f"""
WITH {LOG_CTES}, {table_sizes_cte()}
SELECT (rank() OVER (ORDER BY table_name))::INT AS place, *
FROM sizes WHERE table_name <> 'bronze_sales'"""


def describe_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the column names and types of the silver and gold tables."""
    return catalog.describe_tables(SqlConsole(create_full_warehouse(spark, sf_dir)))
