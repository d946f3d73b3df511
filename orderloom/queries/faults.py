"""Fault injection queries for testing data-quality rules at scale."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import faults
from orderloom.queries.inputs import sales_log
from orderloom.runtime import create_scratch_dir
from orderloom.sources import files
from orderloom.sources.csv_log import write_csv_log
from orderloom.sources.tables import read_table


def corrupt_sales_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the order ledger as a shuffled, corrupted CSV log; return its records with fault labels."""
    corrupted = faults.corrupt_orders(read_table(spark, sf_dir, "order_ledger"))
    write_csv_log(
        faults.to_shuffled_log(corrupted), files.join(create_scratch_dir(spark), "log")
    )
    return corrupted


def fault_detection_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inject faults into the order ledger, cleanse it, and compare detected with injected faults."""
    return faults.audit_fault_detection(
        faults.corrupt_orders(read_table(spark, sf_dir, "order_ledger"))
    )


def append_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the log with exact duplicates of a random 1% of its records, to test deduplication."""
    return faults.append_duplicates(sales_log(spark, sf_dir), ["line_no"])


def shuffle_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the order ledger in a reproducible random order."""
    return faults.shuffle_rows(read_table(spark, sf_dir, "order_ledger"), ["order_id"])
