"""Feature engineering for demand model training and prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.columns import DEMAND_KEY
from orderloom.functions.dates import calendar_features
from orderloom.functions.text import normalize_code
from orderloom.operators.ranking import add_row_number
from orderloom.operators.skew import lookup_join
from orderloom.runtime import materialize

# Maps each categorical column to the prefix of its derived columns.
CATEGORIES = {"store_id": "store", "sku": "sku"}


def daily_demand(lines: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Sum units by date, store and SKU and add calendar features. Zero-demand rows are omitted.

    For an incremental update, pass existing demand rows as ``previous`` and only the new ``lines``.
    """
    units = lines.select(*DEMAND_KEY, F.col("quantity").alias("units"))
    if previous is not None:
        units = units.unionByName(previous.select(*units.columns))
    return (
        units.groupBy(*DEMAND_KEY)
        .agg(F.sum("units").alias("units"))
        .withColumns(calendar_features(F.col("order_date")))
    )


def build_vocabulary(df: DataFrame) -> DataFrame:
    """Index the distinct stores and SKUs separately from 0, in code point order.

    The result has ``key_name``, ``key_value`` and ``code``, and is materialized for lookups.
    """
    distinct_values = df.unpivot(
        [], list(CATEGORIES), "key_name", "key_value"
    ).distinct()
    indexed = add_row_number(
        distinct_values, ["key_value"], "code", within=["key_name"]
    )
    return materialize(indexed.withColumn("code", (F.col("code") - 1).cast("int")))


def encode_keys(
    df: DataFrame, vocabulary: DataFrame, value_col: str = "code"
) -> DataFrame:
    """Look up the vocabulary's ``value_col`` by store and SKU, adding columns like ``store_code``.

    Rows with an unknown store or SKU are kept, with a null encoding.
    """
    for key, prefix in CATEGORIES.items():
        lookup = vocabulary.filter(F.col("key_name") == key).select(
            F.col("key_value").alias(key),
            F.col(value_col).alias(f"{prefix}_{value_col}"),
        )
        df = lookup_join(df, lookup, [key])
    return df


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Retries are exact duplicates, so any row can be kept."""
    return requests.dropDuplicates(["request_id"])


def prepare_requests(requests: DataFrame, latest_sale_date: Column) -> DataFrame:
    """Normalize forecast requests to match the training data and add calendar features.

    A missing forecast date defaults to the day after ``latest_sale_date``.
    """
    return requests.select(
        "request_id",
        *(normalize_code(F.col(key)).alias(key) for key in CATEGORIES),
        F.coalesce("forecast_date", F.date_add(latest_sale_date, 1)).alias(
            "forecast_date"
        ),
    ).withColumns(calendar_features(F.col("forecast_date")))
