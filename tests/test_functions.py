"""Tests for column expressions on edge-case values. The malformed strings are synthetic."""

from datetime import date, datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.functions.dates import calendar_features, utc_date
from orderloom.functions.parsing import (
    has_fraction,
    parse_date,
    parse_double,
    parse_int,
)
from orderloom.functions.scores import clip_at_zero, risk_band
from orderloom.functions.text import blank_to_null, normalize_code
from orderloom.runtime import create_literal_df
from tests import brute_force

YEAR_OR_DAY = "(202[0-4]|[0-3]?[0-9])"


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_literal_df(
        spark, enumerate(values), f"index int, value {data_type}"
    ).repartition(2)
    results = df.select("index", column_fn(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_blank_to_null_trims_unicode_spaces_and_preserves_tabs_and_case(spark):
    cases = {
        " a1 ": "a1",
        "\u3000A\u00a0": "A",
        "\tA\n": "\tA\n",
        "A \n": "A \n",
        "A 1": "A 1",
    }
    assert_cases(spark, blank_to_null, cases | dict.fromkeys([None, "", " \u2009 "]))


def test_normalize_code_applies_full_unicode_uppercasing(spark):
    cases = {
        "  sku-7 ": "SKU-7",
        "crème\u00a0": "CRÈME",
        "maß": "MASS",
        " ": "",
        None: None,
    }
    assert_cases(spark, normalize_code, cases)


def test_date_parsing(spark):
    valid = {
        "2024-1-5": date(2024, 1, 5),
        "\u00a005/01/2024 ": date(2024, 1, 5),
        "29/2/2024": date(2024, 2, 29),
        "0024-01-05": date(24, 1, 5),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-01",
        "2023-02-29",
        "01/13/2024",
        "5/1/24",
        "0000-01-01",
    ]
    invalid += [
        "2024-01-05 09:30:00",
        "2024-01-05\n",
        "\t2024-01-05",
        "05.01.2024",
        "٢٠٢٤-01-05",
    ]
    assert_cases(spark, parse_date, valid | dict.fromkeys(invalid))


def test_quantity_parsing(spark):
    valid = {
        "12.0": 12,
        "2.5": 3,
        "-2.5": -3,
        "2.4999999999999999999999999999999999999999999": 2,
        "\t+1e1\n": 10,
        ".5": 1,
        "7.": 7,
        "0e999": 0,
        "1e-999999999": 0,
        "2147483647.4": 2147483647,
        "-2147483648": -2147483648,
        "0" * 60 + "5": 5,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "1e",
        "1,200",
        "1_000",
        "0x10",
        "5\u00a0",
        "2147483647.5",
        "1e999",
    ]
    assert_cases(spark, parse_int, valid | dict.fromkeys(invalid))


def test_price_parsing(spark):
    valid = {" 41.79 ": 41.79, "8319e-2": 83.19, "-3": -3.0, "+.5": 0.5, "1e-999": 0.0}
    invalid = [
        None,
        "",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "37,97",
        "1d",
        "1f",
        "0x1p3",
        "¤5",
    ]
    assert_cases(spark, parse_double, valid | dict.fromkeys(invalid))


def test_has_fraction_checks_digits_without_precision_loss(spark):
    integral = ["12", "12.0", "1e1", "1.2E1", "1200e-2", "0.0", "0e-5", "+3."]
    fractional = ["3.5", "125e-2", "1.25e1", ".7", "1." + "0" * 50 + "1"]
    assert_cases(
        spark,
        has_fraction,
        dict.fromkeys(integral, False) | dict.fromkeys(fractional, True),
    )


@pytest.mark.parametrize(
    ("parse", "expected", "texts"),
    [
        (
            parse_int,
            brute_force.read_int,
            r"[ \t]?[+-]?[0-9]{0,11}\.?[0459]{0,25}(e-?[0-9]{0,2})?",
        ),
        (
            parse_double,
            brute_force.read_double,
            r"[+ -]?[0-9]{0,4}[.,]?[0-9]*([eEd][0-9]{0,3})?",
        ),
        (
            parse_date,
            brute_force.read_date,
            rf" ?{YEAR_OR_DAY}[-/][01]?[0-9][-/]{YEAR_OR_DAY}",
        ),
    ],
    ids=["quantity", "price", "date"],
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_parsers_match_python_reference(spark, parse, expected, texts, data):
    values = data.draw(
        st.lists(st.from_regex(texts, fullmatch=True), min_size=40, max_size=60)
    )
    assert evaluate(spark, parse, values) == list(map(expected, values))


def test_day_of_week_starts_at_zero_on_sunday(spark):
    def build_feature_array(date_col):
        return F.array(*calendar_features(date_col).values())

    assert_cases(
        spark,
        build_feature_array,
        {date(2024, 1, 7): [0, 7, 1], date(2024, 3, 30): [6, 30, 3]},
        "date",
    )


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        datetime(2025, 3, 1, 23, 59, 59, 999999, timezone.utc): date(2025, 3, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc): date(1969, 12, 31),
    }
    assert_cases(spark, utc_date, cases, "timestamp")


def test_risk_band_upper_bounds_are_inclusive(spark):
    cases = {
        0.0: "Low",
        0.4: "Low",
        0.4001: "Medium",
        0.7: "Medium",
        0.7001: "High",
        None: None,
    }
    assert_cases(spark, risk_band, cases, "double")


def test_clip_at_zero_preserves_null(spark):
    assert_cases(spark, clip_at_zero, {-1.5: 0.0, 2.0: 2.0, None: None}, "double")
