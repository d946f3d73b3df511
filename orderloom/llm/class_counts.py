"""Per-class term counts and significance tests for binary text classification."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CLASSES = (0, 1)
# Chi-squared critical value for p = 0.0001 with one degree of freedom.
MIN_LOG_LIKELIHOOD_RATIO = 15.14
MIN_CONTRAST = 2


def sum_per_class(prefix: str, value: Column) -> list[Column]:
    """Sum ``value`` for each ``label``, as columns ``<prefix>_0`` and ``<prefix>_1``."""
    return [
        F.sum(F.when(F.col("label") == label, value).otherwise(0)).alias(
            f"{prefix}_{label}"
        )
        for label in CLASSES
    ]


def log_likelihood_ratio(prefix: str, totals: Sequence[int]) -> Column:
    """Compute Dunning's log-likelihood ratio from ``sum_per_class`` counts and class totals."""
    pooled_rate = (F.col(f"{prefix}_0") + F.col(f"{prefix}_1")) / sum(totals)
    statistic = F.lit(0.0)
    for label in CLASSES:
        count = F.col(f"{prefix}_{label}")
        for observed, expected_rate in (
            (count, pooled_rate),
            (totals[label] - count, 1 - pooled_rate),
        ):
            contribution = (
                2
                * observed
                * F.log(F.try_divide(observed, totals[label] * expected_rate))
            )
            statistic += F.coalesce(contribution, F.lit(0.0))
    return statistic


def is_discriminative(prefix: str, totals: Sequence[int]) -> Column:
    """Check whether the per-class rates differ significantly and by a large enough ratio.

    The threshold grows with sample size to account for multiple testing, as larger samples contain
    more terms. The minimum rate ratio excludes common words that are slightly skewed only because
    one class has longer texts.
    """
    threshold = max(MIN_LOG_LIKELIHOOD_RATIO, 2 * math.log(sum(totals)))
    rates = [F.col(f"{prefix}_{label}") / totals[label] for label in CLASSES]
    meets_min_contrast = F.greatest(*rates) >= MIN_CONTRAST * F.least(*rates)
    return meets_min_contrast & (log_likelihood_ratio(prefix, totals) >= threshold)
