"""Compaction of the small files written by incremental loads."""

from functools import partial

from pyspark.sql import SparkSession

from orderloom.plans.loads import count_ingested_loads, count_applied_loads
from orderloom.plans.silver import update_silver
from orderloom.runtime import run_concurrently
from orderloom.sources import files
from orderloom.sources.schema import LOAD_TABLES, SILVER, Table
from orderloom.sources.warehouse import LOADS_PER_BLOCK, Warehouse, get_block_no


def compact_warehouse(spark: SparkSession, location: str) -> None:
    """Compact all completed incremental loads into fewer, larger files without changing any rows.

    Files from the full refresh and from already compacted blocks are skipped. If interrupted,
    the next compaction or load resumes from a staged copy.
    """
    warehouse = Warehouse(spark, location)
    _compact_blocks(
        warehouse, range(1, get_block_no(count_ingested_loads(warehouse) - 1) + 1)
    )


def compact_full_block(warehouse: Warehouse) -> None:
    """Compact the latest block if the last load filled it. Called after each streaming micro-batch."""
    last_load = count_ingested_loads(warehouse) - 1
    if last_load > 0 and last_load % LOADS_PER_BLOCK == 0:
        _compact_blocks(
            warehouse, range(get_block_no(last_load), get_block_no(last_load) + 1)
        )


def _compact_blocks(warehouse: Warehouse, blocks: range) -> None:
    if files.exists(warehouse.spark, warehouse.path(SILVER)):
        # A partially processed load must keep its own directories, so finish it before compacting.
        update_silver(warehouse)
    last_load = count_ingested_loads(warehouse) - 1

    def compact_table(table: Table) -> None:
        for block_no in blocks:
            warehouse.compact(
                table, block_no, min(block_no * LOADS_PER_BLOCK, last_load)
            )

    loaded_tables = (
        table for table in LOAD_TABLES if count_applied_loads(warehouse, table)
    )
    run_concurrently(
        warehouse.spark, *(partial(compact_table, table) for table in loaded_tables)
    )
