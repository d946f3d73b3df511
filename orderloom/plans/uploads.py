"""Ingestion of uploaded CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.cleansing import DUPLICATE_RULE
from orderloom.operators.positions import add_upload_position
from orderloom.operators.quality import count_rejections
from orderloom.plans.silver import merge_increment
from orderloom.sources.schema import QUARANTINE, SILVER
from orderloom.sources.uploads import read_uploads
from orderloom.sources.warehouse import Warehouse


def load_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Merge files into bronze, silver and quarantine, and return load statistics per file.

    ``uploads`` has ``file_id``, ``file_name`` and ``file_text``. Every stored record keeps its
    file id in ``_segment``, its file name in ``_source`` and its record number in ``line_no``.
    """
    merge_increment(warehouse, add_upload_position(read_uploads(uploads)))

    lines = warehouse.scan(SILVER)
    rejects = warehouse.scan(QUARANTINE)
    records = lines.unionByName(rejects, allowMissingColumns=True)
    file_stats = records.groupBy(F.col("_segment").alias("file_id")).agg(
        F.count("*").alias("records"),
        F.count("revenue").alias("clean_lines"),
        F.count("rejection_reason").alias("quarantined"),
        count_rejections(DUPLICATE_RULE.reason).alias("duplicates"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        uploads.select("file_id", "file_name")
        .join(file_stats, "file_id", "left")
        .fillna(0)
    )
