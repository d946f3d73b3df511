"""Tests for date boundaries, rankings and metrics, on data small enough to verify by hand."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom.columns import CHURN_FEATURES
from orderloom.functions.scores import risk_band
from orderloom.operators import kpis
from orderloom.operators.churn_features import current_snapshot, labelled_snapshots
from orderloom.queries import churn
from orderloom.runtime import create_literal_df
from tests.comparing import collect_sorted
from tests.samples import day, make_clean_lines


@pytest.fixture
def lines(spark):
    """Return order lines ending on 30 December, which puts the churn cutoff at 15 November."""
    return make_clean_lines(
        spark,
        [
            ("S1", date(2024, 11, 15), 100.0),
            ("S2", date(2024, 11, 1), 50.0),
            ("S2", date(2024, 11, 16), 30.0, "K2"),
            ("S3", date(2024, 11, 30), 20.0),
            ("S4", date(2024, 12, 1), 10.0),
            ("S4", date(2024, 12, 30), 90.0),
        ],
    )


@pytest.fixture
def scores(spark):
    probabilities = [("S3", 0.75), ("S1", 0.75), ("S2", 0.25), ("S4", None)]
    stores_df = create_literal_df(
        spark, probabilities, "store_id string, churn_probability double"
    )
    features = dict.fromkeys(CHURN_FEATURES, F.lit(1))
    return stores_df.withColumns(
        {"risk_band": risk_band(F.col("churn_probability")), **features}
    )


def test_features_include_cutoff_date_and_label_window_starts_next_day(lines):
    assert collect_sorted(labelled_snapshots(lines).drop("asof")) == [
        ("S1", 1, 100.0, 100.0, 0, 1),
        ("S2", 1, 50.0, 50.0, 14, 0),
    ]


def test_revenue_after_cutoff_does_not_leak_into_features(lines):
    inflated_df = lines.withColumn(
        "revenue", F.expr("if(order_date > '2024-11-15', 1e9, revenue)")
    )
    assert collect_sorted(labelled_snapshots(inflated_df)) == collect_sorted(
        labelled_snapshots(lines)
    )


def test_reactivation_does_not_change_earlier_churn_labels(spark):
    reactivated_df = make_clean_lines(
        spark, [("S1", day(0), 1.0), ("S1", day(135), 1.0)]
    )
    labels = collect_sorted(
        labelled_snapshots(reactivated_df, count=4), "asof", "churned"
    )
    assert labels == [(day(0), 1), (day(45), 1), (day(90), 0)]


@pytest.mark.parametrize("window", [1, 7, 30])
def test_active_stores_by_day_matches_rolling_distinct_count(spark, window):
    rng = random.Random(window)
    pre_epoch_offset = (date(1970, 1, 1) - day(60)).days
    orders = [
        (f"S{rng.randrange(40)}", pre_epoch_offset + rng.randrange(130))
        for _ in range(150)
    ]
    expected = [
        (
            day(end),
            len({store for store, offset in orders if end - window < offset <= end}),
        )
        for end in sorted({offset for _, offset in orders})
    ]
    sales_df = make_clean_lines(
        spark, [(store, day(offset), 1.0) for store, offset in orders]
    )
    assert collect_sorted(kpis.active_stores_by_day(sales_df, window)) == expected


def test_top_by_revenue_breaks_ties_by_ascending_id(lines):
    top_stores_df = kpis.top_by_revenue(lines, "store_id", 2)
    assert collect_sorted(top_stores_df) == [(1, "S1", 100.0), (2, "S4", 100.0)]


@pytest.mark.parametrize("tables", ["supplied", "awkward", "empty"])
def test_stratified_split_holds_out_a_quarter_of_each_label(spark, folders, tables):
    sizes = Counter(
        collect_sorted(
            churn.stratified_split(spark, folders[tables]), "churned", "split"
        )
    )
    for label in (0, 1):
        assert (
            abs(
                sizes[label, "test"]
                - (sizes[label, "test"] + sizes[label, "train"]) / 4
            )
            <= 0.5
        )
