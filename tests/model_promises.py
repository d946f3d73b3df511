"""Invariant checks for queries that use a fitted model.

Predictions cannot be reproduced in SQL, but the expected rows and their invariants can be
specified. Each registered check validates one query's result. ``accurate`` enables model quality
thresholds that apply only to datasets with real predictive signal.
"""

import numpy as np
import pandas as pd
import pytest

from orderloom.queries import churn, deliveries
from orderloom.queries.shared_sql import COMBINED_LOG_CTES
from tests import brute_force

MODEL_CHECKS = {}


def register_check(*queries):
    def register(check):
        MODEL_CHECKS.update(dict.fromkeys(queries, check))
        return check

    return register


def assert_rows(result, expected):
    """Assert that both DataFrames match on their common columns, ignoring row order."""
    common_cols = [name for name in expected.columns if name in result.columns]
    left, right = (
        df[common_cols].sort_values(common_cols, ignore_index=True)
        for df in (result, expected)
    )
    pd.testing.assert_frame_equal(left, right, check_dtype=False, rtol=1e-9)


def assert_risk_bands(result):
    assert result.churn_probability.between(0, 1).all()
    band_indices = np.searchsorted([0.4, 0.7], result.churn_probability)
    assert list(result.risk_band) == [
        ["Low", "Medium", "High"][index] for index in band_indices
    ]


def assert_error_metrics(row, reference, fold=1):
    train, test = reference.demand_sides(fold)
    baseline_mae = (test.units - train.units.mean()).abs().mean()
    assert row.baseline_mae == pytest.approx(baseline_mae, nan_ok=True)
    assert np.isnan(row.model_mae) == np.isnan(baseline_mae)
    assert not reference.accurate or row.model_mae <= 0.8 * baseline_mae


def assert_correlates_with_units(result, reference):
    mean_units = reference.demand.groupby(
        ["store_id", "sku"], as_index=False
    ).units.mean()
    merged = result.merge(mean_units)
    assert (
        not reference.accurate
        or merged.predicted_units.rank().corr(merged.units.rank()) > 0.5
    )


def compute_auc(result):
    return brute_force.auc(
        list(zip(result.churn_probability, result.churned, strict=True))
    )


def churn_gap_by_inactivity(result, days=45):
    is_inactive = result.days_since_last_order >= days
    return (
        result.churn_probability[is_inactive].mean()
        - result.churn_probability[~is_inactive].mean()
    )


@register_check(churn.train_churn_model)
def churn_training(result, reference):
    (row,) = result.itertuples()
    assert (row.stores, row.churned_stores) == (
        len(reference.labelled),
        reference.labelled.churned.sum(),
    )
    assert row.churn_rate == pytest.approx(
        reference.labelled.churned.mean(), nan_ok=True
    )
    assert abs(row.test_stores - row.stores / 4) <= 1
    assert not reference.can_rank_churn or row.auc > 0.7


@register_check(churn.churn_holdout_predictions)
def churn_holdout(result, reference):
    assert_rows(result, reference.labelled)
    for _, split_df in result.groupby("split"):
        assert list(split_df.split_auc.unique()) == [
            pytest.approx(compute_auc(split_df))
        ]
    assert not reference.can_rank_churn or result.split_auc.min() > 0.7


@register_check(churn.churn_learning_curve)
def churn_curve(result, reference):
    assert len(result) == (0 if reference.labelled.empty else reference.churn_rounds)
    assert result.is_best.sum() == (not reference.labelled.empty)
    assert (result[["train_log_loss", "test_log_loss"]] > 0).all(axis=None)
    if reference.can_rank_churn:
        class_priors = reference.labelled.churned.value_counts(normalize=True)
        assert result.test_log_loss.min() < -(class_priors * np.log(class_priors)).sum()
        assert result.train_log_loss.iloc[-1] < result.train_log_loss.iloc[0]


@register_check(churn.churn_out_of_time_test)
def out_of_time(result, reference):
    assert_rows(result, reference.labelled)
    assert_risk_bands(result)
    assert not reference.can_rank_churn or compute_auc(result) > 0.7


@register_check(churn.risk_band_calibration)
def calibration(result, reference):
    assert result.stores.sum() == len(reference.labelled)
    observed_rates = result.set_index("risk_band").observed_rate
    assert not reference.accurate or observed_rates["High"] > observed_rates["Low"]


@register_check(churn.gold_churn_scores, churn.risk_matrix)
def scores(result, reference):
    assert_rows(result, reference.stores)
    assert_risk_bands(result)
    assert not reference.accurate or churn_gap_by_inactivity(result) >= 0.2


@register_check(churn.risk_band_counts)
def band_counts(result, reference):
    assert (
        list(result.total_stores)
        == [result.stores.sum()] * 3
        == [len(reference.stores)] * 3
    )
    low_and_high_counts = result.stores[result.risk_band != "Medium"]
    assert (
        not reference.accurate
        or low_and_high_counts.min() >= len(reference.stores) / 10
    )


@register_check(churn.at_risk_stores)
def call_list(result, reference):
    assert_rows(
        result, reference.stores[reference.stores.store_id.isin(result.store_id)]
    )
    ranked = result.sort_values(
        ["churn_probability", "store_id"], ascending=[False, True]
    )
    assert list(ranked.place) == list(range(1, len(result) + 1))
    assert (result.churn_probability > 0.7).all()
    if reference.accurate:
        assert (
            result.days_since_last_order.mean()
            > reference.stores.days_since_last_order.mean()
        )


@register_check(churn.rescore_churn_saved_model)
def rescoring(result, reference):
    assert_rows(result, reference.of(deliveries.UPSERTED_CHURN_SCORING_SQL))
    assert_risk_bands(result)
    assert set(result.store_id[result.previous_probability.notna()]) == set(
        reference.stores.store_id
    )
    assert not reference.accurate or churn_gap_by_inactivity(result) > 0


@register_check(churn.retrain_churn_after_merge)
def retraining(result, reference):
    expected = reference.of(f"""
        WITH {COMBINED_LOG_CTES}
        SELECT store_id, 30 AS window_days, cutoff,
               nullif(count(*) FILTER (order_date <= cutoff), 0) AS training_orders,
               if(training_orders > 0, (max(order_date) <= cutoff)::INT, NULL) AS churned,
               count(*) AS order_count, cutoff + 30 - max(order_date) AS days_since_last_order
        FROM (SELECT *, max(order_date) OVER () - 30 AS cutoff FROM clean_grown)
        GROUP BY store_id, cutoff""")
    assert_rows(result, expected)
    assert_risk_bands(result)
    assert (
        not reference.can_rank_churn or churn_gap_by_inactivity(result, days=30) >= 0.2
    )
