"""Tests for the validation rules and their precedence. The corrupted records are synthetic."""

from datetime import date

from orderloom.columns import LINE_COLUMNS, SALES_COLUMNS
from orderloom.operators.cleansing import accepted, clean_lines, judge_records
from orderloom.operators.quality import duplicate_order_report, quality_by_store
from tests import brute_force
from tests.comparing import assert_same_table, collect_sorted
from tests.samples import make_raw_log, make_dirty_records, make_record


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (make_record("A1"), None),
        (make_record(" ", "junk", quantity="abc"), "missing_order_id"),
        (
            make_record("A2", "2024-02-30", quantity="abc"),
            "unparseable_or_missing_date",
        ),
        (make_record("A3", quantity="2147483648", price="0"), "non_numeric_quantity"),
        (make_record("A4", quantity="0.4", price="0"), "non_positive_quantity"),
        (make_record("A5", price="nan", store=None), "invalid_price"),
        (make_record("A6", store="  ", sku=None), "missing_store"),
        (make_record("A1", sku=None), "missing_sku"),
        (make_record(" A1 "), "duplicate_order_id"),
        (make_record("A4"), "duplicate_order_id"),
        (make_record("a1"), None),
        (make_record(" "), "missing_order_id"),
    ]
    validated_df = judge_records(make_raw_log(spark, [values for values, _ in cases]))
    reasons = [
        reason
        for _, reason in collect_sorted(validated_df, "line_no", "rejection_reason")
    ]
    assert reasons == [reason for _, reason in cases]


def test_repairable_record_is_normalized_and_cast(spark):
    raw_df = make_raw_log(
        spark, [make_record(" A2 ", "8/1/2024", " st1", "  sku-7 ", "3.7", "1e1")]
    )
    expected = ("A2", date(2024, 1, 8), "ST1", "SKU-7", 4, 10.0, 40.0)
    assert collect_sorted(clean_lines(raw_df), *LINE_COLUMNS) == [expected]


def test_validation_matches_python_reference_after_repartition(spark):
    records = make_dirty_records(1500, seed=5, ids=900)
    validated_df = judge_records(make_raw_log(spark, records).repartition(5))
    actual = collect_sorted(
        validated_df, "line_no", *SALES_COLUMNS, "rn", "rejection_reason"
    )
    assert [row[1:] for row in actual] == brute_force.validate_records(records)


def test_clean_lines_matches_full_validation_and_drops_appended_duplicates(spark):
    records = make_dirty_records(600, seed=6, ids=500)
    expected_df = accepted(judge_records(make_raw_log(spark, records)))
    assert_same_table(clean_lines(make_raw_log(spark, records + records)), expected_df)


def test_duplicate_report_distinguishes_duplicates_conflicts_and_blocked_orders(spark):
    raw_df = make_raw_log(
        spark,
        [
            make_record("copy"),
            make_record("copy ", "07/01/2024", sku="k1"),
            make_record("conflict"),
            make_record("conflict", quantity="9"),
            make_record("blocked", store=None),
            make_record("blocked", store=""),
            make_record("blocked"),
            make_record("single"),
        ],
    )
    assert collect_sorted(duplicate_order_report(raw_df)) == [
        ("blocked", 3, 3, 5, False, 1),
        ("conflict", 2, 2, 3, True, 1),
        ("copy", 2, 1, 1, True, 1),
    ]


def test_top_rejection_reason_breaks_ties_alphabetically(spark):
    raw_df = make_raw_log(
        spark,
        [make_record(None), make_record("A", price="0"), make_record("B", store="S2")],
    )
    assert collect_sorted(quality_by_store(judge_records(raw_df))) == [
        ("S1", 0, 2, 0.0, "invalid_price"),
        ("S2", 1, 0, 1.0, None),
    ]
