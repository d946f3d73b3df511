"""Warehouse storage: a directory of Parquet tables on any file system that Spark supports.

Each committed table has a version marker (its *stamp*): a small file recording the warehouse
version that the table reflects. The marker is written last, so jobs can use it to distinguish a
committed table from a stale or partially written one.

Incrementally loaded tables store each load in a ``block_no=B/part_no=N`` partition. Compaction
merges a block's parts into one, whose ``part_no`` is that of the last load.

Rows are usually shuffled by month before writing to avoid small files. A *bulk* write has enough
rows per task to skip that shuffle.
"""

import json
import math
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.operators.churn_features import CHURN_WINDOW_DAYS
from orderloom.operators.kpis import daily_kpis
from orderloom.runtime import COMPRESSED_PARQUET_OPTIONS, bulk_writes, materialize
from orderloom.sources import files
from orderloom.sources.schema import (
    ALL_TABLES,
    BRONZE,
    DAILY_KPI_VIEW,
    DEMAND,
    LOAD_PARTITION_COLUMNS,
    LOAD_HISTORY,
    QUERYABLE_TABLES,
    SILVER,
    Table,
)

LOADS_PER_BLOCK = 32
TARGET_FILE_BYTES = 128 * 1024**2

_VERSION_FILE = "_VERSION"
_JOURNAL_FILE = "_COMPACTING"
_STAGING_DIR = "_spare/rows"
_WINDOW_FILE = "_CHURN_WINDOW_DAYS"
_PUBLISHED_SETTING = "orderloom.published.warehouse"


def get_block_no(load_no: int) -> int:
    """Return the block number of a load. Load 0, the full refresh, has its own block."""
    return math.ceil(load_no / LOADS_PER_BLOCK)


def collect_partitions(table: Table, df: DataFrame) -> list[Row]:
    """Collect the distinct partition values of a table scan, one small row per partition."""
    return df.select(*table.partitions).distinct().collect()


def build_partition_filter(
    partition_cols: Sequence[str], partitions: Sequence[Row]
) -> Column:
    """Build a filter matching the given combinations of ``partition_cols`` values."""
    return F.concat_ws("/", *partition_cols).isin(
        ["/".join(map(str, values)) for values in partitions]
    )


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables under ``location``. Each table supports one writer at a time."""

    spark: SparkSession
    location: str

    def path(self, table: Table, *subpaths: str) -> str:
        """Return the table's directory, or a path under it."""
        return files.join(self.location, table.name, *subpaths)

    def scan(self, table: Table) -> DataFrame:
        """Read a table, including its hidden and partition columns."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def scan_loads(self, table: Table, start: int, stop: int) -> DataFrame:
        """Scan the loads in ``[start, stop)``, pruning earlier partitions."""
        partition_filter = (F.col("part_no") >= start) & (
            F.col("block_no") <= get_block_no(stop - 1)
        )
        return self.scan(table).filter(
            partition_filter & F.col("load_no").between(start, stop - 1)
        )

    def read(self, table: Table) -> DataFrame:
        """Read a committed table's public columns. Bronze also includes extra source columns."""
        self.require(table)
        if table is BRONZE:
            return self.spark.read.parquet(self.path(table)).drop(
                *table.hidden, *table.partitions
            )
        return self.scan(table).select(*table.columns)

    def read_period(
        self, table: Table, start: date | None, end: date | None
    ) -> DataFrame:
        """Read a month-partitioned table from ``start`` to ``end`` inclusive, pruning other months.

        Returns all rows if either bound is ``None``.
        """
        if start is None or end is None:
            return self.read(table)
        self.require(table)
        start_date, end_date = F.lit(start), F.lit(end)
        return (
            self.scan(table)
            .filter(
                F.col("order_month").between(
                    year_month(start_date), year_month(end_date)
                )
            )
            .filter(F.col("order_date").between(start_date, end_date))
            .select(*table.columns)
        )

    def churn_window(self) -> int:
        """Return the days of inactivity that count as churn, as set by the last refresh."""
        stored_days = files.read_text_file(
            self.spark, files.join(self.location, _WINDOW_FILE)
        )
        return int(stored_days or CHURN_WINDOW_DAYS)

    def set_churn_window(self, days: int) -> None:
        """Store the churn window for all subsequent merges, streams and training runs."""
        files.write_text_file(
            self.spark, files.join(self.location, _WINDOW_FILE), str(days)
        )

    def stamp_of(self, table: Table) -> str:
        """Return the table's version, or an empty string if it is missing or uncommitted."""
        return files.read_text_file(
            self.spark, self.path(table, _VERSION_FILE)
        ).partition("\n")[0]

    def edition_of(self, table: Table) -> str:
        """Return a revision token that changes with the table's files, even within one version."""
        marker_tables = (BRONZE, LOAD_HISTORY) if table is BRONZE else (table,)
        return "".join(
            files.read_text_file(self.spark, self.path(t, _VERSION_FILE))
            for t in marker_tables
        )

    def stamp(self, table: Table, version: str) -> None:
        """Mark a table as committed at ``version``, and refresh its view if it is published."""
        marker = f"{version}\n{secrets.token_hex(6)}"
        files.write_text_file(self.spark, self.path(table, _VERSION_FILE), marker)
        # Bronze keeps its full-refresh version. Later loads are committed through the load history.
        changed_table = BRONZE if table is LOAD_HISTORY else table
        is_published = self.spark.conf.get(_PUBLISHED_SETTING, None) == self.location
        if version and is_published and changed_table in QUERYABLE_TABLES:
            self.publish([changed_table])

    def unstamp(self, table: Table) -> None:
        """Mark a table as uncommitted so that the next job rebuilds it."""
        if self.stamp_of(table):
            self.stamp(table, "")

    def require(self, table: Table) -> str:
        """Return the table's committed version, or raise ``FileNotFoundError`` if it has none."""
        version = self.stamp_of(table)
        if not version:
            raise FileNotFoundError(f"{self.path(table)} is missing or unfinished.")
        return version

    def replace(
        self, table: Table, df: DataFrame, version: str = "", bulk: bool = False
    ) -> None:
        """Overwrite a whole table. Without a ``version`` it stays uncommitted until ``stamp``."""
        self.unstamp(table)
        self._writer(table, df, table.partitions, bulk).parquet(self.path(table))
        self.stamp(table, version)

    def replace_partitions(
        self, table: Table, df: DataFrame, also: Sequence[Row] = (), bulk: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``also``.

        All other files are unchanged. The table stays uncommitted until ``stamp`` is called.
        """
        partitions_to_clear = set()
        if also:
            df = materialize(_with_partition_columns(df, table.partitions), packed=True)
            partitions_to_clear = set(also) - set(collect_partitions(table, df))
        self.unstamp(table)
        writer = self._writer(table, df, table.partitions, bulk)
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))
        for partition in partitions_to_clear:
            partition_dirs = (
                f"{name}={value}" for name, value in partition.asDict().items()
            )
            self._writer(table, df.limit(0), ()).parquet(
                self.path(table, *partition_dirs)
            )

    def replace_load(
        self, table: Table, df: DataFrame, load_no: int, bulk: bool = False
    ) -> None:
        """Overwrite the partition of one load, even if ``df`` is empty."""
        load_path = self.path(
            table, f"block_no={get_block_no(load_no)}", f"part_no={load_no}"
        )
        self._writer(
            table, df, table.partitions[len(LOAD_PARTITION_COLUMNS) :], bulk
        ).parquet(load_path)

    def compact(self, table: Table, block_no: int, last_load: int) -> None:
        """Compact a block's loads, ending with ``last_load``, into fewer files.

        A full staging copy and a journal are written first, so a crash at any point loses no data.
        """
        version = self.require(table)
        block_path = self.path(table, f"block_no={block_no}")
        pattern = files.join(
            block_path, *["*"] * (len(table.partitions) - 1), "*.parquet"
        )
        sizes = files.get_file_sizes(self.spark, pattern)
        if len({path.partition("part_no=")[2].split("/")[0] for path in sizes}) < 2:
            return
        reader = self.spark.read.option("mergeSchema", table is BRONZE)
        df = reader.parquet(block_path).filter(F.col("load_no") <= last_load)
        if "order_month" not in table.partitions:
            df = df.coalesce(math.ceil(sum(sizes.values()) / TARGET_FILE_BYTES))
        merged_df = df.withColumn("part_no", F.lit(last_load))
        staging_path = self.path(table, _STAGING_DIR)
        self._writer(table, merged_df, table.partitions[1:]).parquet(staging_path)
        if len(
            files.get_file_sizes(self.spark, pattern.replace(block_path, staging_path))
        ) <= len(sizes):
            journal = {
                "block_no": block_no,
                "version": version,
                "schema": merged_df.schema.toDDL(),
            }
            files.write_text_file(
                self.spark, self.path(table, _JOURNAL_FILE), json.dumps(journal)
            )
            self.finish_compaction(table)
        else:
            self._writer(table, merged_df.limit(0), table.partitions[1:]).parquet(
                staging_path
            )

    def finish_compaction(self, table: Table) -> None:
        """Complete any pending compaction by overwriting the block with its staging copy."""
        journal_path = self.path(table, _JOURNAL_FILE)
        staging_path = self.path(table, _STAGING_DIR)
        if not (journal_text := files.read_text_file(self.spark, journal_path)):
            return
        journal = json.loads(journal_text)
        partition_cols = table.partitions[1:]
        staged_df = self.spark.read.schema(journal["schema"]).parquet(staging_path)
        self.unstamp(table)
        block_path = self.path(table, f"block_no={journal['block_no']}")
        with bulk_writes(self.spark):
            _overwrite_writer(staged_df, partition_cols).parquet(block_path)
        self.stamp(table, journal["version"])
        files.write_text_file(self.spark, journal_path, "")
        _overwrite_writer(staged_df.limit(0), partition_cols).parquet(staging_path)

    def publish(
        self, tables: Sequence[Table] = QUERYABLE_TABLES
    ) -> dict[str, DataFrame]:
        """Register the committed tables and the daily KPIs as temporary views, and return them.

        Subsequent writes in this session refresh the affected views. To pick up writes from other
        sessions as well, use ``orderloom.sql.console.SqlConsole``.
        """
        views = {
            table.name: self._view(table) for table in tables if self.stamp_of(table)
        }
        if SILVER.name in views:
            views[DAILY_KPI_VIEW] = daily_kpis(views[SILVER.name])
        names = [table.name for table in tables] + [DAILY_KPI_VIEW] * (SILVER in tables)
        for name in names:
            if name in views:
                views[name].createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
        self.spark.conf.set(_PUBLISHED_SETTING, self.location)
        return views

    def _view(self, table: Table) -> DataFrame:
        """Read a table so that any filter on ``order_date`` prunes its monthly partitions.

        The table is semi-joined to a calendar of its months, which drops no rows. Spark pushes the
        filter to the calendar too, and dynamic partition pruning scans only the matching months.
        """
        if table not in (SILVER, DEMAND):
            return self.read(table)
        df = self.scan(table)
        pattern = self.path(table, *(f"{name}=*" for name in table.partitions))
        months = {
            int(path.rpartition("=")[2])
            for path in files.get_file_sizes(self.spark, pattern)
        }
        month = F.col("order_month")
        first_day = F.make_date(F.floor(month / 100), month % 100, F.lit(1))
        calendar_df = (
            self.spark.range(0, 1, 1, 1)
            .select(
                F.explode(F.lit(sorted(months)).cast("array<int>")).alias("order_month")
            )
            .withColumn(
                "order_date", F.explode(F.sequence(first_day, F.last_day(first_day)))
            )
        )
        joined_df = df.join(
            F.broadcast(calendar_df), ["order_month", "order_date"], "left_semi"
        )
        return joined_df.select(*table.columns)

    def _writer(
        self,
        table: Table,
        df: DataFrame,
        partition_cols: tuple[str, ...],
        bulk: bool = False,
    ) -> DataFrameWriter:
        files.reserve_paths(self.spark, self.location, (t.name for t in ALL_TABLES))
        df = _with_partition_columns(df, partition_cols)
        # Rebalancing avoids small files while still splitting skewed partitions across tasks.
        if "order_month" in partition_cols and not bulk:
            df = df.hint("rebalance", "order_month")
        if table.sorted_by and bulk:
            # Each partition has an open file. A single numeric sort key avoids row comparisons.
            df = df.sortWithinPartitions(table.sorted_by)
        elif table.sorted_by:
            df = df.hint("rebalance", table.sorted_by)
            df = df.sortWithinPartitions(*partition_cols, table.sorted_by)
        if table is not BRONZE:
            df = df.select(*table.columns, *table.hidden, *partition_cols)
        return _overwrite_writer(df, partition_cols)


def _overwrite_writer(df: DataFrame, partition_cols: Sequence[str]) -> DataFrameWriter:
    writer = df.write.mode("overwrite").partitionBy(*partition_cols)
    return writer.options(**COMPRESSED_PARQUET_OPTIONS, partitionOverwriteMode="static")


def order_month() -> Column:
    """Return the month partition value of a parsed record, or 0 if its date is null."""
    return F.coalesce(year_month(F.col("order_date")), F.lit(0))


def _with_partition_columns(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Derive any of ``partition_cols`` that ``df`` does not already have from a scan."""
    derived = {
        "block_no": F.ceil(F.col("load_no") / LOADS_PER_BLOCK).cast("int"),
        "part_no": F.col("load_no"),
        "order_month": order_month(),
    }
    return df.withColumns(
        {name: derived[name] for name in partition_cols if name not in df.columns}
    )
