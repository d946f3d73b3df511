"""Global ordering of records across all sources.

Deduplication keeps the first record for each order id. A record's *position* is the sort key
``(_segment, _file, line_no)``, and ``_source`` identifies its origin:

============  =============================  ===============  ==================  ===============
Source        ``_segment``                   ``_file``        ``line_no``         ``_source``
============  =============================  ===============  ==================  ===============
Numbered log  before every other segment     empty            line number         null
Plain log     before every other segment     file name        line within file    null
Upload        file number                    empty            record number       file name
Delivery      arrival time, in microseconds  empty            arrival number      delivery id
============  =============================  ===============  ==================  ===============

When a warehouse ingests multiple source types, they sort in the order listed above.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import SALES_COLUMNS

# The lowest quarter of the segment range is reserved for the log, far below any timestamp.
FIRST_LOG_SEGMENT = -(2**63)
LAST_LOG_SEGMENT = -(2**62)


def is_from_log() -> Column:
    """Return true for records whose segment belongs to the sales log."""
    return F.col("_segment") <= LAST_LOG_SEGMENT


def add_log_position(log: DataFrame) -> DataFrame:
    """Add position columns to a log with a numeric ``line_no``. Extra columns pass through."""
    source = F.lit(None).cast("string")
    return log.withColumns(
        {"_segment": F.lit(FIRST_LOG_SEGMENT), "_file": F.lit(""), "_source": source}
    )


def add_delivery_position(deliveries: DataFrame) -> DataFrame:
    """Add position columns that order delivered records by ``ingested_at``, then ``arrival_no``."""
    return deliveries.select(
        F.col("arrival_no").alias("line_no"),
        *SALES_COLUMNS,
        F.unix_micros("ingested_at").alias("_segment"),
        F.lit("").alias("_file"),
        F.col("batch_id").alias("_source"),
    )


def add_upload_position(records: DataFrame) -> DataFrame:
    """Add position columns that order uploaded records by ``file_id``, then ``record_no``."""
    return records.withColumn("_file", F.lit("")).withColumnsRenamed(
        {"record_no": "line_no", "file_id": "_segment", "file_name": "_source"}
    )


def union_log_and_deliveries(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the log and subsequent deliveries, with position columns that sort the log first."""
    log_records = add_log_position(log.select("line_no", *SALES_COLUMNS))
    return log_records.unionByName(add_delivery_position(deliveries))
