"""Spark runtime utilities: shared scratch storage, checkpoints and concurrent jobs."""

import tempfile
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources import files

MAX_CONCURRENT_JOBS = 8

# At or above this row count, a full shuffle costs more than the extra jobs or files that avoid it.
BULK_ROW_THRESHOLD = 1_000_000
BULK_TASK_BYTES = 32 * 1024**2
MAX_OPEN_FILES = 64

# For tables that grow with the log. Delta encodings suit its line numbers and ids, and small row
# groups let several tasks read a file in parallel.
COMPRESSED_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.block.size": BULK_TASK_BYTES // 2,
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_TASK_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"

_bulk_lock = threading.Lock()
_bulk_jobs: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str | None] = {}
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, enabled for checkpoints.

    Only a local session may leave the setting out; it then gets a folder that ends with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = files.TemporaryFolder(spark, tempfile.gettempdir()).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory in shared storage, deleted when its scope or the application ends."""
    scratch_dir = files.TemporaryFolder(spark, get_checkpoint_dir(spark))
    if scope := _scratch_scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated job when it exits.

    For jobs that persist all their results. Stops long-running streams accumulating scratch data.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def is_bulk(df: DataFrame) -> bool:
    """Return whether a stored or materialised DataFrame is too large to be worth shuffling."""
    return df.count() >= BULK_ROW_THRESHOLD


def is_large_increment(increment_df: DataFrame, existing_df: DataFrame) -> bool:
    """Return whether an increment is bulk-sized and at least half the size of the existing data.

    At that size, building a filter on its keys costs about as much as it could save.
    """
    row_count = increment_df.count()
    return row_count >= BULK_ROW_THRESHOLD and 2 * row_count >= existing_df.count()


@contextmanager
def bulk_writes(spark: SparkSession) -> Iterator[None]:
    """Use small input splits and write partitions without sorting for the duration of a block.

    A default-sized split holds more compressed rows than a task can sort or group in memory. Both
    settings are session-wide. The split size is restored when the session's last such block exits.
    Concurrent writers stay enabled, since another thread may have planned a write without a sort.
    """
    with _bulk_lock:
        if not _bulk_jobs[spark]:
            _original_settings[spark] = spark.conf.get(_TASK_BYTES_SETTING, None)
            java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
            split_bytes = java_utils.byteStringAsBytes(
                spark.conf.get(_TASK_BYTES_SETTING)
            )
            spark.conf.set(_TASK_BYTES_SETTING, min(split_bytes, BULK_TASK_BYTES))
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
        _bulk_jobs[spark] += 1
    try:
        yield
    finally:
        with _bulk_lock:
            _bulk_jobs[spark] -= 1
            if not _bulk_jobs[spark]:
                del _bulk_jobs[spark]
                if (original_value := _original_settings.pop(spark)) is None:
                    spark.conf.unset(_TASK_BYTES_SETTING)
                else:
                    spark.conf.set(_TASK_BYTES_SETTING, original_value)


def materialize(df: DataFrame, packed: bool = False) -> DataFrame:
    """Compute ``df`` once into a scratch table in shared storage, where it survives executor loss.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    ``packed`` enables stronger compression, which saves space but is slightly slower.
    """
    spark = df.sparkSession
    path = create_scratch_dir(spark)
    df.write.mode("append").options(
        **COMPRESSED_PARQUET_OPTIONS if packed else {}
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in the given order.

    The jobs inherit the caller's scratch scope, scheduler pool and job group, so they can be
    cancelled together.
    """
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(copy_context().run, inheritable(job)) for job in jobs]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small number of Python rows, such as report metrics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
