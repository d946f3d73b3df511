"""Score toxicity by the likelihood ratio of a toxic and a non-toxic language model.

The two Kneser-Ney models are fitted on a bounded sample of the labelled documents, so they can be
broadcast. Scoring is then a single pass over the corpus, with no shuffle.
"""

import json
import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.class_counts import CLASSES
from orderloom.llm.joins import limit_arrow_batch_size, select_keyed_texts, stored, text
from orderloom.llm.kneser_ney import ClassModels, fit_class_models
from orderloom.llm.winnowing import winnow
from orderloom.llm.words import WHITESPACE_TOKENIZER
from orderloom.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    scratch_scope,
)
from orderloom.sources import files

THRESHOLD = 0.3
MAX_CLASS_DOCUMENTS = 50_000
MAX_CLASS_BYTES = 12 * 1024**2

_MANIFEST_FILE = "toxicity.json"
_NUM_FOLDS = 4
_PASSAGE_WORDS, _SHINGLE_WORDS = 20, 5
# Ratios are damped beyond this many nats per token, so very short texts do not dominate the slope.
_LOG_RATIO_SCALE = 0.01
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models with a logistic calibration of their log-likelihood ratio."""

    classes: ClassModels | None
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, a probability from 0 to 1 that depends only on ``text``.

        A null text or one without words scores 0, as does every text if training lacked a class.
        """
        return limit_arrow_batch_size(docs).withColumn("score", self._chance())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        return limit_arrow_batch_size(docs).filter(self._chance() < threshold)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new ``folder``. The manifest is written last to mark it complete."""
        manifest_path = files.join(folder, _MANIFEST_FILE)
        if files.exists(spark, manifest_path):
            raise FileExistsError(f"There already is a toxicity model in {folder}.")
        if is_fitted := self.classes is not None:
            self.classes.save(spark, folder)
        manifest = {
            "fitted": is_fitted,
            "slope": self.slope,
            "intercept": self.intercept,
        }
        files.write_text_file(spark, manifest_path, json.dumps(manifest))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        """Load a saved model. It reproduces the original model's scores exactly."""
        if not (
            manifest_json := files.read_text_file(
                spark, files.join(folder, _MANIFEST_FILE)
            )
        ):
            raise FileNotFoundError(f"There is no complete toxicity model in {folder}.")
        manifest = json.loads(manifest_json)
        class_models = ClassModels.load(spark, folder) if manifest["fitted"] else None
        return cls(class_models, manifest["slope"], manifest["intercept"])

    def _chance(self) -> Column:
        if self.classes is None:
            return F.lit(0.0)
        logit = self.slope * _scaled_log_ratio(self.classes) + self.intercept
        return F.coalesce(1 / (1 + F.exp(-logit)), F.lit(0.0))


def _scaled_log_ratio(class_models: ClassModels) -> Column:
    return F.asinh(class_models.log_ratio(F.make_valid_utf8(text())) / _LOG_RATIO_SCALE)


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_class_documents: int = MAX_CLASS_DOCUMENTS,
    max_class_bytes: int = MAX_CLASS_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``docs`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Whole, distinct texts are randomly sampled from each class, up to ``max_class_documents`` and
    ``max_class_bytes``. Null labels, null ids, empty texts and near-duplicates of earlier texts are
    ignored. A document with both labels counts in both classes. The calibration is fitted on a
    held-out quarter of the sample, scored by models trained on the rest.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    labelled = materialize(
        texts.select("doc.*", F.octet_length("text").alias("bytes"))
        .filter(F.col("bytes").between(1, max_class_bytes))
        .join(doc_labels.filter(F.col("label").isin(*CLASSES)).distinct(), "doc_id")
        .groupBy("label", "text_hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    class_sizes = dict(labelled.groupBy("label").count().collect())
    if len(class_sizes) < len(CLASSES):
        return ToxicityModel(None)

    sampled_rows = [
        row
        for label in CLASSES
        for row in _sample_class_texts(
            labelled, label, max_class_documents, max_class_bytes
        )
    ]
    sample_keys = create_literal_df(
        spark, sampled_rows, "doc_id long, text_hash long, label int"
    )
    sample = materialize(
        texts.select("doc", "doc.*", "text")
        .join(F.broadcast(sample_keys), ["doc_id", "text_hash"])
        .dropDuplicates(["text_hash", "label"])
        .repartition(spark.sparkContext.defaultParallelism)
        .select(
            "doc",
            F.make_valid_utf8("text").alias("text"),
            "label",
            F.pmod("text_hash", F.lit(_NUM_FOLDS)).cast("int").alias("fold"),
        )
    )
    examples = sample.join(
        F.broadcast(_find_near_duplicates(sample)), "doc", "left_anti"
    )
    is_holdout = F.col("fold") == 0

    def calibrate() -> tuple[float, float]:
        fold_models = fit_class_models(examples.filter(~is_holdout))
        holdout_scores = (
            examples.filter(is_holdout)
            .select(_scaled_log_ratio(fold_models), "label")
            .toArrow()
        )
        fold_models.tables.destroy()
        log_ratios, holdout_labels = (
            column.to_numpy() for column in holdout_scores.drop_null().columns
        )
        return _fit_logistic_calibration(
            log_ratios, holdout_labels, class_sizes[1] / class_sizes[0]
        )

    class_models, calibration = run_concurrently(
        spark, lambda: fit_class_models(examples), calibrate
    )
    return ToxicityModel(class_models, *calibration)


def _sample_class_texts(
    labelled: DataFrame, label: int, max_documents: int, max_bytes: int
) -> list[tuple]:
    """Sample the texts of a class in ascending hash order, up to the document and byte limits."""
    rows = (
        labelled.filter(F.col("label") == label)
        .orderBy("text_hash")
        .take(max_documents)
    )
    rows_with_totals = zip(rows, accumulate(row.bytes for row in rows))
    return [
        (row.doc_id, row.text_hash, label)
        for row, total in rows_with_totals
        if total <= max_bytes
    ]


@stored
def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Find the texts that consist mostly of passages from earlier texts.

    If kept, hundreds of near-duplicates of one text would bias all its words towards its class.
    """
    anchors = materialize(
        winnow(sample, WHITESPACE_TOKENIZER, [_PASSAGE_WORDS], _SHINGLE_WORDS)
    )
    first_seen_counts = (
        anchors.groupBy("anchor").agg(F.min("doc").alias("doc")).groupBy("doc").count()
    )
    anchor_counts = anchors.groupBy("doc").agg(
        F.count_distinct("anchor").alias("anchors")
    )
    doc_stats = anchor_counts.join(first_seen_counts, "doc", "left").fillna(
        0, ["count"]
    )
    return doc_stats.filter(2 * F.col("count") < F.col("anchors")).select("doc")


def _fit_logistic_calibration(
    log_ratios: np.ndarray, labels: np.ndarray, true_odds: float
) -> tuple[float, float]:
    """Fit slope and intercept by Newton's method, correcting from sample to true class odds.

    A weak prior keeps them finite when the classes are separable or the sample is tiny.
    """
    sample_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    prior = weights = np.array([1.0, math.log(sample_odds)])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1.0, 2 * np.abs(step).max())
    return float(weights[0]), float(weights[1]) + math.log(true_odds / sample_odds)
