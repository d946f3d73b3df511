"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.columns import SALES_COLUMNS
from orderloom.sources import files

_RAW_SALES_DDL = ", ".join(f"{name} string" for name in SALES_COLUMNS)

INPUT_SCHEMAS = {
    "raw_sales": f"line_no long, {_RAW_SALES_DDL}",
    "late_sales": f"arrival_no long, batch_id string, ingested_at timestamp, {_RAW_SALES_DDL}",
    "sales_files": "file_id long, file_name string, file_text string",
    "order_ledger": (
        "order_id string, order_date date, store_id string, sku string, quantity int, "
        "unit_price double"
    ),
    "forecast_requests": (
        "request_id long, requested_at timestamp, store_id string, sku string, forecast_date date"
    ),
    "dashboard_ranges": "range_id long, start_date date, end_date date",
    "sql_requests": "statement_id long, sql_text string",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        files.join(input_dir, f"{name}.parquet")
    )


def stream_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, using the schema of table ``name``."""
    return spark.readStream.schema(INPUT_SCHEMAS[name]).parquet(input_dir)
