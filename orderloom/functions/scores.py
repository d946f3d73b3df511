"""Post-processing for model predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Churn risk bands and the inclusive upper probability bounds for Low and Medium.
RISK_BANDS = ("High", "Medium", "Low")
RISK_BAND_THRESHOLDS = (0.4, 0.7)


def risk_band(
    probability: Column, thresholds: tuple[float, float] = RISK_BAND_THRESHOLDS
) -> Column:
    """Bucket a probability as Low, Medium or High. Upper bounds are inclusive; null stays null."""
    low_max, medium_max = thresholds
    return (
        F.when(probability > medium_max, "High")
        .when(probability > low_max, "Medium")
        .when(probability.isNotNull(), "Low")
    )


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < 0, 0.0).otherwise(value)
