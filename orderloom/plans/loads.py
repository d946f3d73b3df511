"""Ingestion of raw records into bronze, one *load* at a time.

A full refresh ingests the whole log as load 0, and each later increment becomes the next load. A
load is committed once ``load_history`` records it; until then, a retry simply overwrites it. The
warehouse's *version* after load N is the batch id of load 0, followed by ``+N`` unless N is 0.
"""

import secrets
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from orderloom.columns import AUDIT_COLUMNS, POSITION_COLUMNS, SALES_COLUMNS
from orderloom.operators.skew import split_by_bloom_filter
from orderloom.runtime import create_literal_df, materialize, scratch_scope
from orderloom.sources.schema import (
    BRONZE,
    LOAD_HISTORY,
    LOAD_OUTCOMES,
    LOAD_TABLES,
    SILVER,
    Table,
)
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Batch:
    """Audit metadata shared by all records in a load."""

    batch_id: str
    ingested_micros: int
    load_no: int

    @classmethod
    def new(cls, load_no: int = 0) -> "Batch":
        """Create a batch with the current timestamp and a random 12-digit hex id."""
        return cls(secrets.token_hex(6), time.time_ns() // 1000, load_no)

    def label(self, records: DataFrame) -> DataFrame:
        """Add the ``_ingested_at``, ``_batch_id`` and ``load_no`` columns."""
        return records.withColumns(
            {
                "_ingested_at": F.timestamp_micros(F.lit(self.ingested_micros)),
                "_batch_id": F.lit(self.batch_id),
                "load_no": F.lit(self.load_no),
            }
        )


def version_for_load_count(warehouse: Warehouse, loads: int) -> str:
    """Return the warehouse version after the given number of loads."""
    return warehouse.require(BRONZE) + (f"+{loads - 1}" if loads > 1 else "")


def count_loads_in_version(warehouse: Warehouse, version: str) -> int:
    """Count the loads in a version, returning 0 if it is empty or predates the last refresh."""
    refresh_id, _, last_load = version.partition("+")
    return (
        int(last_load or 0) + 1
        if refresh_id and refresh_id == warehouse.stamp_of(BRONZE)
        else 0
    )


def count_applied_loads(warehouse: Warehouse, table: Table) -> int:
    """Count the loads applied to a table; 0 if it is missing, incomplete or predates the last refresh."""
    return count_loads_in_version(warehouse, warehouse.stamp_of(table))


def count_ingested_loads(warehouse: Warehouse) -> int:
    """Finish any interrupted compaction, then count the loads since the last refresh."""
    for table in LOAD_TABLES:
        warehouse.finish_compaction(table)
    if not warehouse.stamp_of(BRONZE):
        return 0
    # Fall back to counting history rows if the update of its version marker was interrupted.
    return (
        count_applied_loads(warehouse, LOAD_HISTORY)
        or warehouse.scan(LOAD_HISTORY).count()
    )


def build_load_report(warehouse: Warehouse) -> DataFrame:
    """Build an audit report with record counts by outcome for each load since the last refresh.

    ``silver_rows`` is the silver row count just after the load, and ``first_position`` is the
    position of the load's earliest record. Only the stored history is read, a few rows per load.
    """
    outcomes = warehouse.scan(LOAD_OUTCOMES)
    count_columns = ["clean_lines", "quarantined", "duplicates"]
    outcome_counts = outcomes.groupBy(F.col("origin_load").alias("load_no")).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    silver_growth = outcomes.groupBy("load_no").agg(
        F.sum("clean_lines").alias("growth")
    )
    silver_rows = F.sum("growth").over(Window.orderBy("load_no")).alias("silver_rows")
    return (
        warehouse.scan_loads(
            LOAD_HISTORY,
            0,
            count_loads_in_version(warehouse, warehouse.require(LOAD_HISTORY)),
        )
        .join(outcome_counts, "load_no", "left")
        .join(silver_growth, "load_no", "left")
        .fillna(0)
        .select(
            "load_no",
            *AUDIT_COLUMNS,
            "records",
            *count_columns,
            silver_rows,
            "first_position",
        )
    )


def overwrite_bronze(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite bronze with the raw records and their source positions, adding only audit columns."""
    batch = Batch.new()
    bronze_df = batch.label(records)
    warehouse.replace(BRONZE, bronze_df)
    span = _get_position_range(warehouse.scan(BRONZE))
    if not span.records:
        # An empty partitioned write produces no files, but bronze needs one to preserve its schema.
        warehouse.replace_load(BRONZE, bronze_df.limit(0), 0)
    _enter(warehouse, batch, span, overtakes=False)
    warehouse.stamp(BRONZE, batch.batch_id)


@scratch_scope()
def land_increment(warehouse: Warehouse, records: DataFrame) -> None:
    """Append records with source positions to bronze as the next load, if any of them are new.

    A record is skipped only if one with the same position and the same six values was already
    ingested. Replays are therefore idempotent, even with different batch boundaries, and no data is
    lost if a producer reuses positions. Deduplication reads only loads whose position range
    overlaps the increment.
    """
    ingested_loads = count_ingested_loads(warehouse)
    if not ingested_loads:
        if warehouse.stamp_of(SILVER):
            raise RuntimeError(
                f"The last refresh of {warehouse.location} did not finish."
            )
        overwrite_bronze(warehouse, records)
        return

    records = materialize(records, packed=True)
    span = _get_position_range(records)
    if not span.records:
        return
    reaches_span_start = F.col("last_position") >= _position_literal(span.first)
    overlaps = reaches_span_start & (
        F.col("first_position") <= _position_literal(span.last)
    )
    overlapping_load_no = F.when(overlaps, F.col("load_no"))
    is_out_of_order, first_load, last_load = (
        warehouse.scan_loads(LOAD_HISTORY, 0, ingested_loads)
        .agg(
            F.count_if(reaches_span_start) > 0,
            F.min(overlapping_load_no),
            F.max(overlapping_load_no),
        )
        .first()
    )
    if first_load is not None:
        overlapping_df = warehouse.scan_loads(BRONZE, first_load, last_load + 1).filter(
            _position_range_filter(span)
        )
        records = materialize(
            _drop_already_ingested(records, overlapping_df), packed=True
        )
        span = _get_position_range(records)
    if span.records:
        batch = Batch.new(load_no=ingested_loads)
        warehouse.replace_load(BRONZE, batch.label(records), ingested_loads)
        _enter(warehouse, batch, span, is_out_of_order)


def _drop_already_ingested(records: DataFrame, ingested_df: DataFrame) -> DataFrame:
    candidates_df, _ = split_by_bloom_filter(ingested_df, records, POSITION_COLUMNS)
    dedup_key = F.struct(*POSITION_COLUMNS, *SALES_COLUMNS)
    ingested_keys = candidates_df.select(dedup_key.alias("_landed"))
    return records.join(ingested_keys, dedup_key == F.col("_landed"), "left_anti")


def _get_position_range(records: DataFrame) -> Row:
    position = F.struct(*POSITION_COLUMNS)
    return records.agg(
        F.count("*").alias("records"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
    ).first()


def _position_literal(values: Row) -> Column:
    return F.struct(*map(F.lit, values)).cast(LOAD_HISTORY.columns["first_position"])


def _position_range_filter(span: Row) -> Column:
    """Build per-column position bounds so that Parquet predicate pushdown skips data outside ``span``."""
    predicate = F.lit(True)
    for name, low, high in zip(POSITION_COLUMNS, span.first, span.last, strict=True):
        predicate &= F.col(name).between(low, high)
        if low != high:
            break
    return predicate


def _enter(warehouse: Warehouse, batch: Batch, span: Row, overtakes: bool) -> None:
    columns = "records", "first_position", "last_position", "overtakes"
    schema = ", ".join(f"{name} {LOAD_HISTORY.columns[name]}" for name in columns)
    history_entry = batch.label(
        create_literal_df(warehouse.spark, [(*span, overtakes)], schema)
    )
    if batch.load_no == 0:
        warehouse.replace(LOAD_HISTORY, history_entry, batch.batch_id)
    else:
        warehouse.replace_load(LOAD_HISTORY, history_entry, batch.load_no)
        warehouse.stamp(
            LOAD_HISTORY, version_for_load_count(warehouse, batch.load_no + 1)
        )
