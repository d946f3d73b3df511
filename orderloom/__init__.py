"""Retail sales analytics on Spark: reports, forecasts and churn risk from raw order logs."""

__version__ = "0.1.0"
