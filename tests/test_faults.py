"""Tests that fault injection is deterministic and produces the expected fault types and rates."""

import math
from collections import Counter

import numpy as np
import pytest

from orderloom.columns import POSITION_COLUMNS, SALES_COLUMNS
from orderloom.operators import faults
from orderloom.plans.refresh import refresh_warehouse
from orderloom.queries import faults as queries
from orderloom.sources.csv_log import read_csv_log, write_csv_log
from orderloom.sources.tables import read_table
from tests.comparing import assert_same_table, collect_sorted
from tests.samples import day, write_tables

# Synthetic orders, with codes that need CSV quoting and prices that print in scientific notation.
ORDERS = [
    (
        f"L{n:05}",
        day(n % 400),
        "S,1",
        ['K"1', "CRÈME"][n % 2],
        n % 50 + 1,
        [0.1, 12.5, 3e7][n % 3],
    )
    for n in range(8000)
]


def approx_random_count(expected):
    return pytest.approx(expected, abs=1 + 5 * math.sqrt(expected))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("ledger")
    write_tables(path, order_ledger=ORDERS)
    return str(path)


def test_each_fault_changes_only_its_target_column(spark, folder):
    log_rows = collect_sorted(queries.corrupt_sales_log(spark, folder))
    originals, duplicates = (
        [row[:7] for row in log_rows if row[7] is flag] for flag in (False, True)
    )
    assert set(duplicates) <= set(originals)
    assert len(set(duplicates)) == len(duplicates) == approx_random_count(80)

    for (order_id, order_date, store, sku, quantity, price), row in zip(
        ORDERS, originals, strict=True
    ):
        fault = row[6]
        dates = {"missing_date": None, "junk_date": "not-a-date"}
        dates["day_first_date"] = f"{order_date:%d/%m/%Y}"
        quantities = {"negative_quantity": str(-quantity), "junk_quantity": "abc"}
        assert row[:3] == (order_id, dates.get(fault, str(order_date)), store)
        assert row[3] == (f"  {sku.lower()} " if fault == "messy_sku" else sku)
        assert row[4] == quantities.get(fault, str(quantity))
        assert float(row[5]) == (0 if fault == "zero_price" else price)

    fault_rates = {fault.name: fault.share for fault in faults.FAULTS} | {
        faults.NO_FAULT: 0.5
    }
    expected = {
        name: approx_random_count(rate * len(ORDERS))
        for name, rate in fault_rates.items()
    }
    assert dict(Counter(row[6] for row in originals)) == expected


def test_results_are_independent_of_partitioning(spark, folder):
    ledger_df = read_table(spark, folder, "order_ledger")
    repartitioned_df = ledger_df.repartition(5)
    assert_same_table(
        faults.corrupt_orders(repartitioned_df), faults.corrupt_orders(ledger_df)
    )
    shuffled_df = queries.shuffle_rows(spark, folder)
    assert_same_table(faults.shuffle_rows(repartitioned_df, ["order_id"]), shuffled_df)
    assert collect_sorted(faults.corrupt_orders(ledger_df, seed=1)) != collect_sorted(
        faults.corrupt_orders(ledger_df)
    )


def assert_uncorrelated_with_id(order_ids):
    correlation = np.corrcoef(
        range(len(order_ids)), [int(order_id[1:]) for order_id in order_ids]
    )[0, 1]
    assert abs(correlation) < 5 / math.sqrt(len(order_ids))


def test_shuffle_rows_returns_random_permutation(spark, folder):
    shuffled_rows = collect_sorted(queries.shuffle_rows(spark, folder))
    assert [row[0] for row in shuffled_rows] == list(range(1, len(ORDERS) + 1))
    assert sorted(row[1:] for row in shuffled_rows) == ORDERS
    assert_uncorrelated_with_id([row[1] for row in shuffled_rows])


def test_exported_log_is_shuffled_and_preserves_faults(spark, folder, tmp_path):
    corrupted_df = faults.corrupt_orders(read_table(spark, folder, "order_ledger"))
    write_csv_log(faults.to_shuffled_log(corrupted_df), str(tmp_path / "log"))
    exported_df = read_csv_log(spark, str(tmp_path / "log"))
    assert collect_sorted(exported_df, *SALES_COLUMNS) == collect_sorted(
        corrupted_df, *SALES_COLUMNS
    )
    assert_uncorrelated_with_id(
        [row[-1] for row in collect_sorted(exported_df, *POSITION_COLUMNS, "order_id")]
    )


def test_validation_detects_exactly_the_injected_faults(spark, folder):
    audit_rows = queries.fault_detection_audit(spark, folder).collect()
    assert len(audit_rows) == 8 and sum(row.lines for row in audit_rows) == len(ORDERS)
    for row in audit_rows:
        is_repairable = row.fault in ("day_first_date", "messy_sku", "none")
        assert row.accepted == (row.lines if is_repairable else 0)
        assert row.rejected_as_expected == row.lines + row.copies - row.accepted
        assert row.rejected_otherwise == 0


def test_refresh_from_six_column_export_rejects_injected_faults(
    spark, folder, tmp_path
):
    corrupted_df = faults.corrupt_orders(read_table(spark, folder, "order_ledger"))
    write_csv_log(faults.to_shuffled_log(corrupted_df), str(tmp_path / "log"))
    reason_by_fault = {fault.name: fault.reason for fault in faults.FAULTS}
    expected = Counter(
        reason_by_fault.get(fault) or "duplicate_order_id"
        for fault, is_duplicate in collect_sorted(corrupted_df, "fault", "is_copy")
        if reason_by_fault.get(fault) or is_duplicate
    )
    report_df = refresh_warehouse(
        spark, str(tmp_path / "log"), str(tmp_path / "warehouse")
    )
    assert (
        dict(
            collect_sorted(
                report_df.filter("section = 'rejection'"), "item", "row_count"
            )
        )
        == expected
    )


def test_audit_lists_every_fault_for_empty_ledger(spark, folders):
    assert (
        collect_sorted(queries.fault_detection_audit(spark, folders["empty"]), "lines")
        == [(0,)] * 8
    )
    assert queries.corrupt_sales_log(spark, folders["empty"]).isEmpty()


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
def test_appended_duplicates_are_exact(spark, folders, tables):
    input_rows = collect_sorted(read_table(spark, folders[tables], "raw_sales"))
    output_rows = collect_sorted(queries.append_duplicates(spark, folders[tables]))
    duplicates = [row[:-1] for row in output_rows if row[-1]]
    assert [row[:-1] for row in output_rows if not row[-1]] == input_rows
    assert set(duplicates) <= set(input_rows)
    assert (
        len(set(duplicates))
        == len(duplicates)
        == approx_random_count(len(input_rows) / 100)
    )


def test_inject_faults_rejects_total_rate_above_one(spark, folder):
    with pytest.raises(ValueError, match="more than all lines"):
        faults.inject_faults(
            read_table(spark, folder, "order_ledger"), faults.FAULTS * 3
        )
