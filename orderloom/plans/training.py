"""Training pipelines: evaluate each model on a holdout set, refit it on all data and save it.

Evaluation metrics do not block the final fit, so the two run concurrently. Every run first applies
pending loads to the gold tables to avoid training on stale labels.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.scores import RISK_BANDS
from orderloom.models import churn_validation, demand_validation
from orderloom.models.boosting import BoostingParams
from orderloom.models.churn import CHURN_BOOSTING, ChurnModel, fit_churn
from orderloom.models.demand import DEMAND_BOOSTING, fit_demand
from orderloom.operators.demand_features import build_vocabulary
from orderloom.operators.risk import in_band
from orderloom.plans.refresh import process_pending_loads
from orderloom.runtime import run_concurrently, create_literal_df, materialize
from orderloom.sources import files
from orderloom.sources.schema import CHURN_SCORES, CHURN_SCORING, CHURN_TRAINING, DEMAND
from orderloom.sources.warehouse import Warehouse


def demand_model_path(model_dir: str) -> str:
    """Return the path of the demand model under ``model_dir``."""
    return files.join(model_dir, "demand")


def churn_model_path(model_dir: str) -> str:
    """Return the path of the churn model under ``model_dir``."""
    return files.join(model_dir, "churn")


def train_demand(
    warehouse: Warehouse, model_dir: str, boosting: BoostingParams = DEMAND_BOOSTING
) -> DataFrame:
    """Train and save the demand model. Return one row comparing model and baseline holdout MAE."""
    process_pending_loads(warehouse)
    version = warehouse.require(DEMAND)
    demand = warehouse.read(DEMAND)
    vocabulary = build_vocabulary(demand)

    def refit() -> None:
        fit_demand(demand, vocabulary, boosting).save(
            demand_model_path(model_dir), version
        )

    evaluate = partial(demand_validation.holdout_errors, demand, vocabulary, boosting)
    errors, _ = run_concurrently(warehouse.spark, evaluate, refit)
    store_count, sku_count = (
        vocabulary.agg(F.count_if(F.col("key_name") == key)).scalar()
        for key in ("store_id", "sku")
    )
    return create_literal_df(
        warehouse.spark, [errors], demand_validation.HOLDOUT_ERRORS
    ).select(
        "cutoff",
        "train_rows",
        "test_rows",
        store_count.alias("stores"),
        sku_count.alias("skus"),
        "baseline_mae",
        "model_mae",
    )


def refit_churn(
    warehouse: Warehouse, model_dir: str, boosting: BoostingParams = CHURN_BOOSTING
) -> None:
    """Fit the churn model on all current labels and save it with the warehouse's churn window."""
    process_pending_loads(warehouse)
    version = warehouse.require(CHURN_TRAINING)
    model = fit_churn(
        warehouse.read(CHURN_TRAINING), boosting, warehouse.churn_window()
    )
    model.save(warehouse.spark, churn_model_path(model_dir), version)


def train_churn(
    warehouse: Warehouse, model_dir: str, boosting: BoostingParams = CHURN_BOOSTING
) -> DataFrame:
    """Train and save the churn model. Return one row with the churn rate and holdout AUC."""
    process_pending_loads(warehouse)
    labelled = warehouse.read(CHURN_TRAINING)
    refit = partial(refit_churn, warehouse, model_dir, boosting)
    evaluate = partial(churn_validation.holdout_predictions, labelled, boosting)
    predictions, _ = run_concurrently(warehouse.spark, evaluate, refit)
    is_holdout = F.col("split") == "test"
    auc = churn_validation.auc_by_side(predictions.filter(is_holdout)).select(
        "split_auc"
    )
    return predictions.agg(
        F.count("*").alias("stores"),
        F.count_if(F.col("churned") == 1).alias("churned_stores"),
        F.avg("churned").alias("churn_rate"),
        F.count_if(is_holdout).alias("test_stores"),
    ).withColumn("auc", auc.scalar())


def score_stores(warehouse: Warehouse, model: ChurnModel) -> None:
    """Score every store's current features with ``model`` and overwrite the churn scores table."""
    version = warehouse.require(CHURN_SCORING)
    warehouse.replace(CHURN_SCORES, model.score(warehouse.read(CHURN_SCORING)), version)


def rescore_stores(warehouse: Warehouse, model_dir: str) -> None:
    """Score every store with the saved churn model, without retraining."""
    score_stores(
        warehouse, ChurnModel.load(warehouse.spark, churn_model_path(model_dir))
    )


def train_and_score(
    spark: SparkSession,
    location: str,
    model_dir: str,
    demand_boosting: BoostingParams = DEMAND_BOOSTING,
    churn_boosting: BoostingParams = CHURN_BOOSTING,
) -> DataFrame:
    """Train both models on the gold tables, overwrite models and scores, and return a summary row."""
    warehouse = Warehouse(spark, location)
    process_pending_loads(warehouse)

    def train_churn_and_score() -> DataFrame:
        report = train_churn(warehouse, model_dir, churn_boosting)
        rescore_stores(warehouse, model_dir)
        return materialize(report)

    demand_report, churn_report = run_concurrently(
        spark,
        partial(train_demand, warehouse, model_dir, demand_boosting),
        train_churn_and_score,
    )
    metrics = {
        "demand_rows": demand_report.select(F.col("train_rows") + F.col("test_rows")),
        "baseline_mae": demand_report.select("baseline_mae"),
        "model_mae": demand_report.select("model_mae"),
        "churn_stores": churn_report.select("stores"),
        "churn_rate": churn_report.select("churn_rate"),
        "auc": churn_report.select("auc"),
    }
    band_counts = warehouse.read(CHURN_SCORES).agg(
        F.count("*").alias("scored_stores"),
        *(
            F.count_if(in_band(band)).alias(f"{band.lower()}_stores")
            for band in RISK_BANDS
        ),
    )
    return band_counts.select(
        *(value.scalar().alias(name) for name, value in metrics.items()), "*"
    )
