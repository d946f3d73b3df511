"""Incremental updates of the silver and quarantine tables from bronze.

An index stores the order id, position and month of every record, sorted by a hash bucket of the id.
An increment looks up its ids in the index and reads no existing lines, unless one of its records
supersedes an existing record (same id, earlier position). In that case only the superseded records
are revalidated, only their partitions are rewritten, and the lines removed from silver are recorded
for the gold tables.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import AUDIT_COLUMNS, POSITION_COLUMNS, SALES_COLUMNS
from orderloom.operators.cleansing import (
    DUPLICATE_RULE,
    accepted,
    validate_stored_records,
    validate_typed_records,
    filter_rejected,
    parse_records,
)
from orderloom.operators.quality import count_rejections
from orderloom.operators.skew import split_by_bloom_filter
from orderloom.plans.loads import (
    land_increment,
    count_ingested_loads,
    count_applied_loads,
    version_for_load_count,
)
from orderloom.runtime import (
    bulk_writes,
    run_concurrently,
    is_bulk,
    materialize,
    is_large_increment,
    scratch_scope,
)
from orderloom.sources import files
from orderloom.sources.schema import (
    BRONZE,
    GOLD_TABLES,
    LOAD_PARTITION_COLUMNS,
    LOAD_HISTORY,
    LOAD_OUTCOMES,
    ORDER_INDEX,
    QUARANTINE,
    SILVER,
    WITHDRAWN,
    Table,
)
from orderloom.sources.warehouse import (
    Warehouse,
    build_partition_filter,
    order_month,
    collect_partitions,
)

ID_BUCKETS = 4096

_VALIDATION_OUTPUT_TABLES = (SILVER, QUARANTINE, ORDER_INDEX, LOAD_OUTCOMES)
# Break ties on position by ingestion order, then by column values.
_DEDUP_ORDER_COLUMNS = (*POSITION_COLUMNS, "load_no", *SALES_COLUMNS[1:])
_RECORD_KEY = ["order_id", *POSITION_COLUMNS]
_TYPED_COLUMNS = (
    *SALES_COLUMNS,
    *POSITION_COLUMNS,
    "_source",
    *AUDIT_COLUMNS,
    "load_no",
    *LOAD_PARTITION_COLUMNS,
)


def merge_increment(warehouse: Warehouse, records: DataFrame) -> None:
    """Ingest records with position columns, insert new valid lines into silver and quarantine the rest.

    The merge is idempotent and gives the same result as cleansing all records in one batch,
    regardless of how the increments are split or ordered.
    """
    land_increment(warehouse, records)
    update_silver(warehouse)


@scratch_scope()
def update_silver(warehouse: Warehouse) -> None:
    """Validate pending bronze loads and apply them to silver and quarantine.

    Each load has its own partition, so a retry overwrites the load instead of duplicating it. If a
    run fails while rewriting existing partitions, the next run reprocesses all loads.
    """
    num_ingested = count_ingested_loads(warehouse)
    num_applied = min(
        count_applied_loads(warehouse, table) for table in _VALIDATION_OUTPUT_TABLES
    )
    if num_applied == num_ingested:
        return
    for table in GOLD_TABLES:
        if count_applied_loads(warehouse, table) > num_applied:
            warehouse.unstamp(table)
    with bulk_writes(warehouse.spark):
        _process_loads(warehouse, num_applied, num_ingested)


def _process_loads(warehouse: Warehouse, num_applied: int, num_ingested: int) -> None:
    def write_tables(outputs: dict[Table, DataFrame]) -> None:
        pending = range(num_applied, num_ingested)
        jobs = (
            partial(_write_pending_loads, warehouse, *output, pending, bulk)
            for output in outputs.items()
        )
        run_concurrently(warehouse.spark, *jobs)

    raw = warehouse.scan_loads(BRONZE, num_applied, num_ingested)
    records = parse_records(raw).select(*_TYPED_COLUMNS)
    bulk = is_bulk(raw)
    existing_ids, superseded = _find_existing_records(
        warehouse, records, num_applied, num_ingested, bulk
    )
    if superseded is not None:
        records = records.unionByName(superseded.select(*_TYPED_COLUMNS))
    if bulk and superseded is None:
        validated = validate_stored_records(
            raw.select(*_TYPED_COLUMNS), _DEDUP_ORDER_COLUMNS, existing_ids
        )
    else:
        validated = validate_typed_records(
            records, _DEDUP_ORDER_COLUMNS, existing_ids, bulk
        )
    # Parsing a bulk load again costs no more than materializing it.
    validated = (
        _with_pushdown_barrier(validated)
        if bulk
        else materialize(validated, packed=True)
    )
    new_records = validated.filter(F.col("load_no") >= num_applied)
    base_outputs = {
        SILVER: accepted(new_records),
        QUARANTINE: filter_rejected(new_records),
    }

    if superseded is not None:
        _rewrite_superseded_partitions(
            warehouse, superseded, validated.filter(F.col("load_no") < num_applied)
        )
    if bulk:
        write_tables(base_outputs)
        lines, rejects = (
            warehouse.scan_loads(table, num_applied, num_ingested)
            for table in base_outputs
        )
        new_records = lines.unionByName(rejects, allowMissingColumns=True)

    derived = {
        ORDER_INDEX: _build_index_entries(new_records),
        LOAD_OUTCOMES: _aggregate_load_outcomes(new_records),
    }
    if superseded is not None:
        withdrawn = _as_withdrawn(
            superseded.filter(F.isnotnull("revenue")), num_ingested - 1
        )
        derived[WITHDRAWN] = withdrawn
        derived[LOAD_OUTCOMES] = derived[LOAD_OUTCOMES].unionByName(
            _build_outcome_corrections(withdrawn)
        )
    elif not num_applied and files.exists(warehouse.spark, warehouse.path(WITHDRAWN)):
        derived[WITHDRAWN] = _as_withdrawn(new_records.limit(0), 0)
    write_tables(derived if bulk else base_outputs | derived)

    version = version_for_load_count(warehouse, num_ingested)
    for table in reversed(base_outputs | derived):
        warehouse.stamp(table, version)


def _with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Return the same rows but block predicate pushdown, which would parse filtered columns twice."""
    row_struct = F.struct(*rows.drop("load_no").columns)
    return rows.select("load_no", F.inline(F.array(row_struct)))


def _find_existing_records(
    warehouse: Warehouse,
    records: DataFrame,
    num_applied: int,
    num_ingested: int,
    bulk: bool,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Match existing records by order id; return the ids of earlier ones and the superseded rows."""
    if not num_applied:
        return None, None
    if (
        warehouse.scan_loads(LOAD_HISTORY, num_applied, num_ingested)
        .filter("overtakes")
        .isEmpty()
    ):
        return _find_existing_ids(warehouse, records, num_applied, bulk), None

    position = F.struct(*POSITION_COLUMNS)
    min_positions = materialize(
        records.groupBy("order_id").agg(F.min(position).alias("first"))
    )
    matches = materialize(
        look_up_order_ids(warehouse, records, num_applied).join(
            min_positions, "order_id"
        )
    )
    later = matches.filter(position > F.col("first"))
    partition_columns = ["block_no", "order_month"]
    if not (partitions := later.select(partition_columns).distinct().collect()):
        return matches, None
    lines, rejects = (
        warehouse.scan_loads(table, 0, num_applied).filter(
            build_partition_filter(partition_columns, partitions)
        )
        for table in (SILVER, QUARANTINE)
    )
    candidates, _ = split_by_bloom_filter(
        lines.unionByName(rejects, allowMissingColumns=True), later, _RECORD_KEY
    )
    superseded = materialize(candidates.join(later, _RECORD_KEY, "left_semi"))
    return matches.filter(position <= F.col("first")), superseded


def _find_existing_ids(
    warehouse: Warehouse, records: DataFrame, num_applied: int, bulk: bool
) -> DataFrame:
    """Return a superset of the existing order ids found in ``records``. Bulk loads read it twice."""
    if bulk and is_large_increment(
        records, index := warehouse.scan_loads(ORDER_INDEX, 0, num_applied)
    ):
        return index.select("order_id")
    existing_ids = look_up_order_ids(warehouse, records, num_applied).select("order_id")
    return materialize(existing_ids, packed=True) if bulk else existing_ids


def look_up_order_ids(
    warehouse: Warehouse, records: DataFrame, loads: int
) -> DataFrame:
    """Return index entries from the first ``loads`` loads that may match a typed record's order id.

    Only row groups containing the records' buckets are read, and a Bloom filter keeps likely matches.
    """
    entries = warehouse.scan_loads(ORDER_INDEX, 0, loads)
    (buckets,) = records.agg(F.collect_set(_id_bucket())).first()
    # An IN list covering most buckets would prune almost nothing and is slow to plan.
    if 0 < len(buckets) < ID_BUCKETS / 2:
        entries = entries.filter(f"id_bucket IN ({', '.join(map(str, buckets))})")
    return split_by_bloom_filter(entries, records, ["order_id"])[0]


def _id_bucket() -> Column:
    return F.pmod(F.xxhash64("order_id"), F.lit(ID_BUCKETS)).cast("int")


def _build_index_entries(validated: DataFrame) -> DataFrame:
    index_columns = {"id_bucket": _id_bucket(), "order_month": order_month()}
    return validated.filter(F.isnotnull("order_id")).withColumns(index_columns)


def _aggregate_load_outcomes(validated: DataFrame) -> DataFrame:
    return validated.groupBy("load_no", F.col("load_no").alias("origin_load")).agg(
        F.count_if(F.isnull("rejection_reason")).alias("clean_lines"),
        F.count("rejection_reason").alias("quarantined"),
        count_rejections(DUPLICATE_RULE.reason).alias("duplicates"),
    )


def _as_withdrawn(lines: DataFrame, load_no: int) -> DataFrame:
    with_origin = lines.drop(*LOAD_PARTITION_COLUMNS).withColumnRenamed(
        "load_no", "origin_load"
    )
    return with_origin.withColumns(
        {"load_no": F.lit(load_no), "order_month": order_month()}
    )


def _build_outcome_corrections(withdrawn: DataFrame) -> DataFrame:
    line_count = F.count("*")
    return withdrawn.groupBy("load_no", "origin_load").agg(
        (-line_count).alias("clean_lines"),
        line_count.alias("quarantined"),
        line_count.alias("duplicates"),
    )


def _rewrite_superseded_partitions(
    warehouse: Warehouse, superseded: DataFrame, revalidated: DataFrame
) -> None:
    """Rewrite the partitions of superseded records, which are no longer the earliest for their id."""

    def rewrite_partitions(
        table: Table, affected: DataFrame, inserts: DataFrame | None
    ) -> None:
        if partitions := collect_partitions(table, affected):
            existing = warehouse.scan(table).filter(
                build_partition_filter(table.partitions, partitions)
            )
            rows = existing.join(superseded, _RECORD_KEY, "left_anti")
            if inserts is not None:
                rows = rows.unionByName(
                    inserts.withColumn("order_month", order_month())
                )
            warehouse.replace_partitions(table, rows, also=partitions)

    run_concurrently(
        warehouse.spark,
        partial(
            rewrite_partitions, SILVER, superseded.filter(F.isnotnull("revenue")), None
        ),
        partial(rewrite_partitions, QUARANTINE, superseded, revalidated),
    )


def _write_pending_loads(
    warehouse: Warehouse, table: Table, rows: DataFrame, pending: range, bulk: bool
) -> None:
    if pending.start == 0:
        warehouse.replace(table, rows, bulk=bulk)
        return
    for load_no in pending:
        warehouse.replace_load(
            table, rows.filter(F.col("load_no") == load_no), load_no, bulk
        )
