"""Shared hyperparameters, training data preparation and persistence for the two GBT models."""

import json
import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.runtime import get_checkpoint_dir
from orderloom.sources import files

# Each tree level takes one pass over the training data. The per-task overhead of a pass (launching
# the task and merging its result) is roughly the cost of reading this many rows.
TASK_COST_IN_ROWS = 6_000
MAX_ROWS_PER_TASK = 2_000_000
MIN_TASKS = 2
# Training blocks store each bin index in a single byte.
MAX_BLOCK_BINS = 256

_MANIFEST_FILE = "model.json"
_TREES_FOLDER = "trees"


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a gradient-boosted tree ensemble."""

    trees: int
    depth: int
    rate: float
    row_share: float = 1.0
    seed: int = 42
    bins: int = 64

    @property
    def suits_blocks(self) -> bool:
        """Whether ``orderloom.models.block_boosting`` supports these hyperparameters."""
        return self.row_share == 1 and self.bins <= MAX_BLOCK_BINS

    def as_params(self) -> dict[str, Any]:
        """Return the hyperparameters as keyword arguments for MLlib's GBT estimators."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.rate,
            "subsamplingRate": self.row_share,
            "seed": self.seed,
            "maxBins": self.bins,
        }


def assemble_features(
    df: DataFrame,
    feature_names: Sequence[str],
    cardinalities: Mapping[str, int] | None = None,
    as_array: bool = False,
) -> DataFrame:
    """Assemble the given columns, in order, into a ``features`` vector (an array if ``as_array``).

    ``cardinalities`` maps each categorical feature to its number of categories. A null feature
    fails the job, since there is no safe value to impute.
    """
    attributes = [
        {"idx": feature_names.index(name), "name": name, "num_vals": cardinality}
        for name, cardinality in (cardinalities or {}).items()
    ]
    metadata = {
        "ml_attr": {"attrs": {"nominal": attributes}, "num_attrs": len(feature_names)}
    }
    values = F.array(*feature_columns(feature_names))
    vector = values if as_array else array_to_vector(values)
    return df.select(
        "*", vector.alias("features", metadata=metadata if cardinalities else None)
    )


def feature_columns(feature_names: Sequence[str]) -> list[Column]:
    """Return the features as sanitized double columns. A null value fails the job."""
    return [_sanitize_feature(name).alias(name) for name in feature_names]


def _sanitize_feature(name: str) -> Column:
    """Cast a feature to double, clamp positive infinity and raise on null.

    Sums of extreme but valid prices can overflow to infinity, which MLlib rejects.
    """
    value = F.col(name).cast("double")
    clamped = F.when(value == math.inf, sys.float_info.max).otherwise(value)
    return F.coalesce(clamped, F.raise_error(f"The feature {name} is null."))


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition training data evenly, sort each partition by ``keys`` and checkpoint it.

    Sorting makes MLlib's row sampling reproducible regardless of input order. Checkpointing
    truncates the lineage so the query plan is not shipped with each of a fit's thousands of tasks.
    """
    get_checkpoint_dir(df.sparkSession)
    optimal_tasks = math.isqrt(row_count // TASK_COST_IN_ROWS)
    num_partitions = max(
        MIN_TASKS, optimal_tasks, math.ceil(row_count / MAX_ROWS_PER_TASK)
    )
    return (
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).checkpoint()
    )


def save_model_bundle(
    spark: SparkSession,
    model_dir: str,
    manifest: dict[str, Any],
    tree_model: MLWritable | None,
    **tables: DataFrame,
) -> None:
    """Overwrite the model in ``model_dir``. The manifest is written last as a completion marker."""
    files.reserve_paths(spark, model_dir, [_MANIFEST_FILE, _TREES_FOLDER, *tables])
    manifest_path = files.join(model_dir, _MANIFEST_FILE)
    files.write_text_file(spark, manifest_path, "")
    if tree_model is not None:
        tree_model.write().session(spark).overwrite().save(trees_path(model_dir))
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(files.join(model_dir, name))
    files.write_text_file(
        spark, manifest_path, json.dumps({**manifest, "fitted": tree_model is not None})
    )


def trees_path(model_dir: str) -> str:
    """Return the path to a saved model's tree ensemble."""
    return files.join(model_dir, _TREES_FOLDER)


def read_manifest(spark: SparkSession, model_dir: str) -> dict[str, Any]:
    """Read a model's manifest, raising ``FileNotFoundError`` if the save is incomplete."""
    try:
        return json.loads(
            files.read_text_file(spark, files.join(model_dir, _MANIFEST_FILE))
        )
    except json.JSONDecodeError:
        raise FileNotFoundError(f"There is no complete model in {model_dir}.") from None
