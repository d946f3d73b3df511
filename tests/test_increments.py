"""Tests that merges and streams match a full rebuild despite late data, replays and crashes."""

from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import pytest

from orderloom.columns import SALES_COLUMNS
from orderloom.operators import skew
from orderloom.operators.churn_features import current_snapshot, labelled_snapshots
from orderloom.operators.demand_features import daily_demand
from orderloom.operators.kpis import daily_kpis
from orderloom.operators.positions import add_log_position
from orderloom.plans import compaction, gold
from orderloom.plans.compaction import compact_warehouse
from orderloom.plans.loads import build_load_report
from orderloom.plans.silver import look_up_order_ids, merge_increment
from orderloom.runtime import run_concurrently, create_literal_df
from orderloom.sources import warehouse as warehouse_module
from orderloom.sources.csv_log import LOG_COLUMNS, stream_csv_log, write_csv_log
from orderloom.sources.schema import (
    ARRIVAL_OUTCOMES,
    BRONZE,
    CHURN_SCORING,
    CHURN_TRAINING,
    DEMAND,
    QUARANTINE,
    SILVER,
    STORED_KPIS,
)
from orderloom.streaming.monitoring import monitor_deliveries
from orderloom.streaming.sales import ingest_sales
from tests import brute_force
from tests.comparing import (
    assert_same_table,
    files_under,
    physical_plan,
    collect_sorted,
)
from tests.samples import day, make_raw_log, make_dirty_records, make_record
from tests.stopping import stopped_after_writing, stopped_before_writing

RECORDS = make_dirty_records(240, seed=3, ids=200, days=370)
UPDATES = [
    gold.update_daily_kpis,
    gold.update_demand,
    gold.update_churn_scoring,
    gold.update_churn_training,
]


def make_increment(spark, start, end):
    return make_raw_log(spark, RECORDS[start:end], first_line=start)


def merge(warehouse, raw_df):
    merge_increment(warehouse, add_log_position(raw_df))
    run_concurrently(
        warehouse.spark, *(partial(update, warehouse) for update in UPDATES)
    )


def assert_matches_full_rebuild(warehouse, records=RECORDS):
    validated_rows = [
        (line_no, *row)
        for line_no, row in enumerate(brute_force.validate_records(records))
    ]
    silver_df = warehouse.scan(SILVER)
    quarantine_df = warehouse.read(QUARANTINE)
    assert collect_sorted(warehouse.read(BRONZE), "line_no") == [
        row[:1] for row in validated_rows
    ]
    assert collect_sorted(silver_df, "line_no", *SALES_COLUMNS) == [
        row[:7] for row in validated_rows if not row[-1]
    ]
    assert collect_sorted(quarantine_df, *quarantine_df.columns[:9]) == [
        row for row in validated_rows if row[-1]
    ]
    gold_builders = {
        STORED_KPIS: daily_kpis,
        DEMAND: daily_demand,
        CHURN_SCORING: current_snapshot,
        CHURN_TRAINING: labelled_snapshots,
    }

    def assert_table_matches(table):
        assert_same_table(warehouse.read(table), gold_builders[table](silver_df))

    run_concurrently(
        warehouse.spark,
        *(partial(assert_table_matches, table) for table in gold_builders),
    )


@pytest.mark.parametrize(
    "cuts",
    [
        [(0, 100), (100, 101), (101, 240)],
        [(0, 0), (0, 150), (100, 240)],
        [(0, 60), (180, 240), (60, 180)],
        [(120, 240), (0, 120)],
    ],
    ids=["in order", "empty and overlapping", "overtaken", "reversed"],
)
def test_merge_is_independent_of_batch_boundaries_and_order(spark, warehouse, cuts):
    for start, end in cuts:
        merge(warehouse, make_increment(spark, start, end))
    assert_matches_full_rebuild(warehouse)


def test_merge_handles_saturated_key_filter(spark, warehouse, monkeypatch):
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    merge(warehouse, make_increment(spark, 0, 100))
    merge(warehouse, make_increment(spark, 100, 240))
    assert_matches_full_rebuild(warehouse)


def test_merge_writes_only_affected_partitions_and_is_idempotent(spark, warehouse):
    records = [
        make_record("A", day(0)),
        make_record("B", day(40)),
        make_record("C", day(40)),
        make_record("A", day(1)),
    ]
    merge(warehouse, make_raw_log(spark, records[:2], first_line=0))
    january_partition = f"{warehouse.path(DEMAND)}/order_month=202401"
    unaffected_partitions = [f"{warehouse.path(SILVER)}/block_no=0", january_partition]
    files_before = list(map(files_under, unaffected_partitions))

    increment_df = make_raw_log(spark, records[2:], first_line=2)
    merge(warehouse, increment_df)
    assert (
        all(files_before)
        and list(map(files_under, unaffected_partitions)) == files_before
    )
    assert_matches_full_rebuild(warehouse, records)

    files_after_merge = files_under(warehouse.location)
    merge(warehouse, increment_df)
    assert files_under(warehouse.location) == files_after_merge


def test_late_record_rewrites_only_month_partitions_with_its_order_id(spark, warehouse):
    records = [
        make_record("A", day(40)),
        make_record("A", day(200)),
        make_record("B", day(0), store="S2"),
    ]
    records += [
        make_record("C", day(0), price="free"),
        make_record("D", day(100)),
        make_record("A", day(100)),
    ]
    merge(warehouse, make_raw_log(spark, records[1:], first_line=1))

    def get_partition_files(partition):
        all_files = files_under(warehouse.location)
        return {
            path: mtime for path, mtime in all_files.items() if partition in str(path)
        }

    silver_april = f"{SILVER.name}/block_no=0/part_no=0/order_month=202404"
    january_files = get_partition_files("=202401")
    april_files = get_partition_files(silver_april)
    merge(warehouse, make_raw_log(spark, records[:1], first_line=0))
    assert january_files and get_partition_files("=202401") == january_files
    assert april_files and get_partition_files(silver_april) == april_files
    assert_matches_full_rebuild(warehouse, records)


def test_merge_does_not_scan_unaffected_month_partitions(spark, warehouse):
    records = [
        make_record("A", day(0)),
        make_record("B", day(0), price="free"),
        make_record("C", day(200)),
    ]
    records += [
        make_record("A", day(210)),
        make_record("B", day(210)),
        make_record("D", day(210)),
    ]
    merge(warehouse, make_raw_log(spark, records[:3], first_line=0))
    unaffected_files = [
        *Path(warehouse.location).rglob("order_month=202401/*.parquet"),
        *Path(warehouse.path(BRONZE)).rglob("*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in unaffected_files}
    for path, content in original_contents.items():
        # Temporarily zero out the file so that any scan of it fails.
        path.write_bytes(bytes(len(content)))
    merge(warehouse, make_raw_log(spark, records[3:], first_line=3))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert_matches_full_rebuild(warehouse, records)

    lookup_df = look_up_order_ids(warehouse, make_raw_log(spark, records[:2]), loads=2)
    assert "In(id_bucket" in physical_plan(lookup_df).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopped_before_writing, QUARANTINE),
        partial(stopped_after_writing, SILVER),
        partial(stopped_after_writing, DEMAND),
        partial(stopped_after_writing, STORED_KPIS),
    ],
    ids=["before quarantine", "after silver", "after demand", "after KPIs"],
)
def test_retry_after_crash_does_not_double_count(spark, warehouse, stop):
    merge(warehouse, make_increment(spark, 0, 100))
    with stop():
        merge(warehouse, make_increment(spark, 100, 240))
    merge(warehouse, make_increment(spark, 100, 240))
    assert_matches_full_rebuild(warehouse)


@pytest.mark.parametrize(
    "stop",
    [
        partial(stopped_before_writing, QUARANTINE),
        partial(stopped_after_writing, SILVER),
    ],
    ids=["amid the rewrite", "amid the stamps"],
)
def test_retry_after_crash_removes_retracted_rows_from_gold(spark, warehouse, stop):
    merge(warehouse, make_increment(spark, 100, 240))
    with stop():
        merge(warehouse, make_increment(spark, 0, 100))
    merge(warehouse, make_increment(spark, 0, 100))
    assert_matches_full_rebuild(warehouse)


def test_compaction_recovers_from_crash_and_preserves_query_results(spark, warehouse):
    for start, end in [(0, 60), (60, 100), (150, 200), (200, 240)]:
        merge_increment(warehouse, add_log_position(make_increment(spark, start, end)))
    warehouse.publish()
    tables = (BRONZE, SILVER, QUARANTINE)

    def collect_results():
        return [
            collect_sorted(build_load_report(warehouse)),
            *(collect_sorted(spark.table(t.name)) for t in tables),
        ]

    def count_files():
        return [
            len(list(Path(warehouse.path(table)).rglob("*.parquet")))
            for table in tables
        ]

    results_before = collect_results()
    counts_before = count_files()
    with stopped_after_writing(BRONZE):
        compact_warehouse(spark, warehouse.location)
    compact_warehouse(spark, warehouse.location)
    assert collect_results() == results_before
    assert all(
        0 < after < before
        for after, before in zip(count_files(), counts_before, strict=True)
    )

    merge(warehouse, make_increment(spark, 80, 170))
    assert_matches_full_rebuild(warehouse)


def stream_files(warehouse, folder, **file_texts):
    (input_dir := folder / "inbox").mkdir(exist_ok=True)
    for name, text in file_texts.items():
        (input_dir / f"{name}.csv").write_text(text)
        stream_df = stream_csv_log(warehouse.spark, str(input_dir))
        ingest_sales(stream_df, warehouse, str(folder / "progress")).awaitTermination()


def make_csv_text(columns, *records):
    return "".join(",".join(map(str, fields)) + "\n" for fields in (columns, *records))


def test_stream_keeps_rows_with_reused_line_numbers_and_skips_replays(
    warehouse, tmp_path
):
    first_csv = make_csv_text(
        LOG_COLUMNS, (1, *make_record("A")), (2, *make_record("B"))
    )
    second_csv = make_csv_text(
        LOG_COLUMNS,
        (1, *make_record("C")),
        (2, *make_record("D")),
        (1, *make_record("A", sku="AA")),
    )
    stream_files(warehouse, tmp_path, one=first_csv, two=second_csv, again=first_csv)
    assert collect_sorted(warehouse.read(SILVER), "order_id", "sku") == [
        (key, "K1") for key in "ABCD"
    ]
    assert collect_sorted(build_load_report(warehouse), "load_no", "records") == [
        (0, 2),
        (1, 3),
    ]


def test_files_without_line_numbers_rank_by_name_not_arrival(
    warehouse, tmp_path, monkeypatch
):
    for module in (compaction, warehouse_module):
        monkeypatch.setattr(module, "LOADS_PER_BLOCK", 2)
    late_csv, early_csv = (
        make_csv_text(SALES_COLUMNS, make_record("A", sku=sku))
        for sku in ("LATE", "EARLY")
    )
    stream_files(warehouse, tmp_path, b=late_csv, c=late_csv, a=early_csv)
    assert collect_sorted(warehouse.read(SILVER), "sku") == [("EARLY",)]
    assert collect_sorted(warehouse.scan(QUARANTINE), "_file", "rn") == [
        ("b.csv", 2),
        ("c.csv", 3),
    ]
    partitions = Path(warehouse.path(BRONZE)).glob("block_no=1/part_no=*")
    assert [partition.name for partition in partitions] == ["part_no=2"]


def test_stream_resumes_after_batch_load_crash_and_late_file(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")

    def ingest_available_files():
        stream_df = stream_csv_log(spark, input_dir, files_per_batch=1)
        ingest_sales(
            stream_df, warehouse, str(tmp_path / "progress"), UPDATES
        ).awaitTermination()

    merge(warehouse, make_increment(spark, 0, 80))
    write_csv_log(make_increment(spark, 160, 240).coalesce(1), input_dir, append=True)
    with stopped_after_writing(CHURN_SCORING):
        ingest_available_files()
    write_csv_log(make_increment(spark, 80, 160).coalesce(1), input_dir, append=True)
    ingest_available_files()
    assert collect_sorted(build_load_report(warehouse), "records") == [(80,)] * 3
    round_tripped_records = [
        tuple(value or None for value in values) for values in RECORDS[80:]
    ]
    assert_matches_full_rebuild(warehouse, RECORDS[:80] + round_tripped_records)


def test_monitor_recovers_from_crash_and_counts_late_data(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    schema = "ingested_at timestamp, " + ", ".join(
        f"{name} string" for name in SALES_COLUMNS
    )

    def append_and_run_monitor(year, *records):
        rows = [
            (datetime(year, 1, 1, 23, tzinfo=timezone.utc), *values)
            for values in records
        ]
        create_literal_df(spark, rows, schema).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        monitor_deliveries(
            stream_df, warehouse, str(tmp_path / "progress")
        ).awaitTermination()

    with stopped_after_writing(ARRIVAL_OUTCOMES):
        append_and_run_monitor(2025, make_record("A"), make_record("A"))
    append_and_run_monitor(2024, make_record("B", price="free"))
    expected = [(day(0), "invalid_price", 1), (day(366), "valid", 2)]
    assert collect_sorted(warehouse.read(ARRIVAL_OUTCOMES)) == expected
