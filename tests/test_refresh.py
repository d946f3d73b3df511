"""Tests for overwrite protection and failure handling in the full refresh."""

from dataclasses import replace
from pathlib import Path

import pytest

from orderloom.columns import POSITION_COLUMNS
from orderloom.operators.positions import add_log_position
from orderloom.plans import loads
from orderloom.plans.refresh import extend, refresh_warehouse
from orderloom.plans.silver import merge_increment
from orderloom.plans.training import churn_model_path, refit_churn
from orderloom.sources.csv_log import write_csv_log
from orderloom.sources.schema import BRONZE, SILVER
from tests.comparing import files_under, collect_sorted
from tests.samples import day, make_raw_log, make_record
from tests.stopping import SimulatedCrash

RECORDS = [
    make_record("A", day(0)),
    make_record("B", day(40), store="S2"),
    make_record("C", day(60)),
    make_record("A", day(99)),
    (None,) * 6,
]


@pytest.fixture
def refresh(spark, warehouse, tmp_path_factory):
    def run_refresh(records, **options):
        log_dir = str(tmp_path_factory.mktemp("export") / "log")
        write_csv_log(make_raw_log(spark, records), log_dir)
        report_df = refresh_warehouse(spark, log_dir, warehouse.location, **options)
        return dict(collect_sorted(report_df, "item", "row_count"))

    return run_refresh


def test_refresh_does_not_overwrite_unmanaged_directory(warehouse, refresh):
    unmanaged_file = Path(warehouse.path(SILVER), "precious.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError, match="not written by orderloom"):
        refresh(RECORDS)
    assert list(files_under(warehouse.location)) == [unmanaged_file]


def test_merge_is_rejected_after_incomplete_refresh(
    spark, warehouse, refresh, monkeypatch
):
    def simulate_crash(*_, **__):
        raise SimulatedCrash

    refresh(RECORDS)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(loads, "_enter", simulate_crash)
        refresh(RECORDS)
    with pytest.raises(RuntimeError, match="did not finish"):
        merge_increment(
            warehouse,
            add_log_position(make_raw_log(spark, [make_record("D")], first_line=9)),
        )
    assert len(collect_sorted(warehouse.scan(BRONZE), *POSITION_COLUMNS)) == len(
        RECORDS
    )
