"""Queries for churn labelling, training, validation, scoring and reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.columns import CHURN_FEATURES
from orderloom.models import churn_validation
from orderloom.models.churn import ChurnModel, fit_churn
from orderloom.operators import churn_features, metrics, risk
from orderloom.operators.positions import add_log_position
from orderloom.plans import gold, refresh, training
from orderloom.plans.silver import merge_increment
from orderloom.queries.inputs import (
    create_cleansed_warehouse,
    late_records,
    clean_sales_lines,
    create_empty_warehouse,
    sales_log,
    create_warehouse_with_table,
)
from orderloom.queries.shared_sql import MAX_ORDER_DATE_SQL, LOG_CTES, snapshots_cte
from orderloom.runtime import materialize, create_scratch_dir
from orderloom.sources.schema import CHURN_SCORES, CHURN_SCORING, CHURN_TRAINING


def _labelled_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return churn_features.labelled_snapshots(clean_sales_lines(spark, sf_dir))


def _train_and_score_stores(lines: DataFrame) -> DataFrame:
    """Fit on all labelled stores, write every store's score, and read the scores back."""
    warehouse = create_warehouse_with_table(
        CHURN_SCORING, churn_features.current_snapshot(lines)
    )
    model = fit_churn(materialize(churn_features.labelled_snapshots(lines)))
    training.score_stores(warehouse, model)
    return warehouse.read(CHURN_SCORES)


def _materialize_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    return materialize(
        clean_sales_lines(spark, sf_dir).select(
            "order_date", "store_id", "sku", "revenue"
        )
    )


def churn_rate_by_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the churn rate for several churn window lengths."""
    return churn_features.compute_churn_rate_by_window(clean_sales_lines(spark, sf_dir))


CHURN_RATE_BY_WINDOW_SQL = f"""
WITH {LOG_CTES},
cutoffs AS (
    SELECT window_days, {MAX_ORDER_DATE_SQL} - window_days AS cutoff
    FROM (SELECT unnest([15, 30, 45, 60, 90]) AS window_days)
),
spans AS (SELECT min(order_date) AS opened, max(order_date) AS closed FROM clean GROUP BY store_id)
SELECT window_days, cutoff AS "asof", count(opened) AS stores,
       count(*) FILTER (closed <= cutoff) AS churned_stores,
       avg((closed <= cutoff)::INT) AS churn_rate
FROM cutoffs LEFT JOIN spans ON opened <= cutoff GROUP BY window_days, cutoff"""


def churn_snapshot_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill labelled point-in-time store features for eight historical cutoffs."""
    return churn_features.labelled_snapshots(clean_sales_lines(spark, sf_dir), count=8)


SNAPSHOT_BACKFILL_SQL = (
    f"WITH {LOG_CTES}, {snapshots_cte('range(45, 361, 45)')} SELECT * FROM snapshots"
)


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out a random 25% of the labelled stores, stratified by churn label."""
    labels = _labelled_stores(spark, sf_dir).select("store_id", "churned")
    return churn_validation.split_stores(labels)


def churn_feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each churn feature as a baseline for the churn model."""
    return metrics.feature_auc(
        _labelled_stores(spark, sf_dir), CHURN_FEATURES, "churned"
    )


FEATURE_AUC_SQL = f"""
WITH {LOG_CTES}, {snapshots_cte("[45]")},
features AS (SELECT unnest({list(CHURN_FEATURES)}) AS feature),
scores AS (
    SELECT churned, unnest({list(CHURN_FEATURES)}) AS feature,
           unnest([{", ".join(CHURN_FEATURES)}]::DOUBLE[]) AS score
    FROM snapshots
),
areas AS (
    SELECT feature, avg((sign(gone.score - stayed.score) + 1) / 2) AS auc
    FROM scores gone JOIN scores stayed USING (feature)
    WHERE gone.churned = 1 AND stayed.churned = 0 GROUP BY feature
)
SELECT feature,
       (SELECT count(*) FROM snapshots WHERE churned = 1) AS positives,
       (SELECT count(*) FROM snapshots WHERE churned = 0) AS negatives, auc
FROM features LEFT JOIN areas USING (feature)"""


def recency_risk_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank and band all stores by order recency alone, as a fallback when there is no churn model."""
    return risk.recency_risk(
        churn_features.current_snapshot(clean_sales_lines(spark, sf_dir))
    )


RECENCY_RISK_SQL = f"""
WITH {LOG_CTES},
silences AS (SELECT store_id, {MAX_ORDER_DATE_SQL} - max(order_date) AS days FROM clean GROUP BY store_id)
SELECT rank() OVER (ORDER BY days DESC, store_id) AS place, store_id,
       days AS days_since_last_order, days / (days + 45) AS risk_score,
       if(days <= 30, 'Low', if(days <= 105, 'Medium', 'High')) AS risk_band
FROM silences"""


def train_churn_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the churn model on a stratified holdout, refit it on all stores and save it."""
    warehouse = create_warehouse_with_table(
        CHURN_TRAINING, _labelled_stores(spark, sf_dir)
    )
    return training.train_churn(warehouse, create_scratch_dir(spark))


def churn_holdout_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return probabilities and true labels for training and holdout stores, with AUC per split."""
    predictions = churn_validation.holdout_predictions(_labelled_stores(spark, sf_dir))
    return churn_validation.with_side_auc(predictions)


def churn_learning_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute training and holdout log loss after each tree to show where overfitting starts."""
    return churn_validation.learning_curve(_labelled_stores(spark, sf_dir))


def churn_out_of_time_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on one snapshot and evaluate on the snapshot 45 days later, mirroring production use."""
    return churn_validation.out_of_time_test(clean_sales_lines(spark, sf_dir))


def risk_band_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed churn per risk band in the out-of-time test."""
    return risk.band_calibration(churn_out_of_time_test(spark, sf_dir))


def gold_churn_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a churn probability and a Low, Medium or High risk band for every store."""
    return _train_and_score_stores(_materialize_sales(spark, sf_dir))


def risk_band_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stores at high, medium and low risk of churn."""
    return risk.band_counts(gold_churn_scores(spark, sf_dir))


def risk_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's recency, lifetime spend, churn probability and risk band."""
    return risk.risk_matrix(gold_churn_scores(spark, sf_dir))


def at_risk_stores(
    spark: SparkSession, sf_dir: str, *, only_high: bool = True
) -> DataFrame:
    """List the stores to contact, highest risk first. Set ``only_high=False`` to include all bands."""
    return risk.call_list(gold_churn_scores(spark, sf_dir), only_high)


def sku_revenue_at_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the revenue at risk from store churn for each SKU."""
    lines = _materialize_sales(spark, sf_dir)
    return risk.revenue_at_risk(lines, _train_and_score_stores(lines))


def rescore_churn_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the stores in the log, merge the deliveries, and rescore with the saved model."""
    warehouse = create_cleansed_warehouse(spark, sf_dir)
    model_dir = create_scratch_dir(spark)
    gold.update_churn_training(warehouse)
    gold.update_churn_scoring(warehouse)
    model = fit_churn(warehouse.read(CHURN_TRAINING))
    model.save(spark, training.churn_model_path(model_dir))
    training.score_stores(warehouse, model)
    previous_probability = F.col("churn_probability").alias("previous_probability")
    previous_scores = materialize(
        warehouse.read(CHURN_SCORES).select("store_id", previous_probability)
    )

    merge_increment(warehouse, late_records(spark, sf_dir))
    gold.update_churn_scoring(warehouse)
    training.rescore_stores(warehouse, model_dir)
    return (
        warehouse.read(CHURN_SCORES)
        .join(previous_scores, "store_id", "left")
        .select(
            *CHURN_SCORING.columns,
            "previous_probability",
            "churn_probability",
            "risk_band",
        )
    )


def retrain_churn_after_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh with a 30-day churn window, then merge, retrain and rescore using the stored window.

    Each store's score is joined to its training row, which is null for stores too new to be labelled.
    """
    warehouse = create_empty_warehouse(spark)
    model_dir = create_scratch_dir(spark)
    refresh.rebuild_tables(
        warehouse, add_log_position(sales_log(spark, sf_dir)), window_days=30
    )
    refresh.extend(warehouse, late_records(spark, sf_dir))
    training.refit_churn(warehouse, model_dir)
    training.rescore_stores(warehouse, model_dir)

    window_days = ChurnModel.load(
        spark, training.churn_model_path(model_dir)
    ).window_days
    training_orders = F.col("order_count").alias("training_orders")
    labels = warehouse.read(CHURN_TRAINING).select(
        "store_id", training_orders, "churned"
    )
    return (
        warehouse.read(CHURN_SCORES)
        .join(labels, "store_id", "left")
        .select(
            "store_id",
            F.lit(window_days).alias("window_days"),
            F.date_sub("asof", window_days).alias("cutoff"),
            "training_orders",
            "churned",
            "order_count",
            "days_since_last_order",
            "churn_probability",
            "risk_band",
        )
    )
