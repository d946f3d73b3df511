"""Input readers and setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.models.demand import fit_demand
from orderloom.operators.cleansing import clean_lines
from orderloom.operators.demand_features import build_vocabulary, daily_demand
from orderloom.operators.positions import add_delivery_position, add_log_position
from orderloom.plans.loads import Batch, overwrite_bronze
from orderloom.plans.refresh import rebuild_tables
from orderloom.plans.silver import update_silver
from orderloom.plans.training import demand_model_path
from orderloom.runtime import materialize, create_scratch_dir
from orderloom.sources import files
from orderloom.sources.csv_log import LOG_COLUMNS, read_csv_log, write_csv_log
from orderloom.sources.schema import SILVER, Table
from orderloom.sources.tables import read_table
from orderloom.sources.warehouse import Warehouse


def sales_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the raw sales log records with their line numbers."""
    return read_table(spark, sf_dir, "raw_sales").select(*LOG_COLUMNS)


def clean_sales_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid, deduplicated lines of the sales log."""
    return clean_lines(sales_log(spark, sf_dir))


def demand_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate clean lines into units per date, store and SKU, materialized for repeated reads."""
    return materialize(daily_demand(clean_sales_lines(spark, sf_dir)))


def train_and_save_demand_model(demand: DataFrame) -> str:
    """Fit the model on all demand rows, save it with its vocabulary, and return its path."""
    model_path = demand_model_path(create_scratch_dir(demand.sparkSession))
    fit_demand(demand, build_vocabulary(demand)).save(model_path)
    return model_path


def export_sales_log(spark: SparkSession, sf_dir: str) -> str:
    """Export the sales log as gzipped CSV files and return the output directory."""
    output_dir = files.join(create_scratch_dir(spark), "log")
    write_csv_log(sales_log(spark, sf_dir), output_dir, gzip=True)
    return output_dir


def late_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the records delivered after the log was closed and add their position columns."""
    return add_delivery_position(read_table(spark, sf_dir, "late_sales"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, create_scratch_dir(spark))


def create_warehouse_with_table(table: Table, rows: DataFrame) -> Warehouse:
    """Create a warehouse containing only the given gold table."""
    warehouse = create_empty_warehouse(rows.sparkSession)
    warehouse.replace(table, rows, Batch.new().batch_id)
    return warehouse


def create_silver_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse containing only a silver table of the log's clean lines."""
    warehouse = create_empty_warehouse(spark)
    batch = Batch.new()
    warehouse.replace(
        SILVER,
        batch.label(add_log_position(clean_sales_lines(spark, sf_dir))),
        batch.batch_id,
    )
    return warehouse


def create_cleansed_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse with the log loaded into bronze, silver and quarantine, ready for increments."""
    warehouse = create_empty_warehouse(spark)
    overwrite_bronze(warehouse, add_log_position(sales_log(spark, sf_dir)))
    update_silver(warehouse)
    return warehouse


def create_full_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """Create a warehouse and run a full refresh from a CSV export of the log."""
    warehouse = create_empty_warehouse(spark)
    rebuild_tables(warehouse, read_csv_log(spark, export_sales_log(spark, sf_dir)))
    return warehouse
