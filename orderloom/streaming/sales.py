"""Streaming ingestion of the sales log into a warehouse.

There is no watermark: order ids never expire and late records are always processed. Deduplication
uses the warehouse's own index rather than a second copy in the state store. This also lets a stream
resume from a batch refresh and correct records when files arrive out of order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.plans.compaction import compact_full_block
from orderloom.plans.loads import land_increment
from orderloom.plans.silver import merge_increment
from orderloom.runtime import run_concurrently, scratch_scope
from orderloom.sources.csv_log import read_file_batch
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.batches import start_batches


def ingest_bronze(
    file_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest ``stream_csv_log`` files into bronze, each record once, one load per micro-batch."""
    return _start_ingest_stream(
        file_stream, warehouse, partial(land_increment, warehouse), checkpoint, interval
    )


def ingest_sales(
    file_stream: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    gold_updates: Sequence[Callable[[Warehouse], None]] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into bronze, silver and quarantine, then run ``gold_updates``.

    The updates are functions from ``orderloom.plans.gold``; ``update_gold`` keeps all gold tables
    ready for training.
    """

    def merge_batch(records_df: DataFrame) -> None:
        merge_increment(warehouse, records_df)
        run_concurrently(
            warehouse.spark, *(partial(update, warehouse) for update in gold_updates)
        )

    return _start_ingest_stream(
        file_stream, warehouse, merge_batch, checkpoint, interval
    )


def _start_ingest_stream(
    file_stream: DataFrame,
    warehouse: Warehouse,
    load_records: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            if (records_df := read_file_batch(warehouse.spark, batch_df)) is not None:
                load_records(records_df)
        compact_full_block(warehouse)

    return start_batches(file_stream, process_batch, checkpoint, interval)
