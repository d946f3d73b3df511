"""Helpers for joining results back to documents while shuffling as little text as possible.

Operators use ``doc`` as the join key: a struct of ``doc_id`` and a hash of ``text``. Rows with a
null or duplicate id therefore still get the result for their own text.

Counts and other aggregates are materialized before they are joined back to their rows. Both sides
of the join are then plain shuffles, so adaptive query execution can split skewed keys across tasks.
"""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import fits_broadcast, split_by_bloom_filter
from orderloom.runtime import materialize, create_scratch_dir, scratch_scope

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 1024**2


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 8 MB unless already configured, and return ``docs``.

    Spark's default is eight times that, and a task holds several copies of a batch off-heap.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def text() -> Column:
    """Cast the ``text`` column to string, in case it holds only untyped nulls."""
    return F.col("text").cast("string").alias("text")


def _doc_key() -> Column:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text()).alias("text_hash")).alias("doc")


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``doc`` key, ``text`` and ``extra_cols``."""
    return limit_arrow_batch_size(docs).select(_doc_key(), text(), *extra_cols)


def split_by_doc_keys(
    docs: DataFrame, doc_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose key may be in the materialized ``doc_keys``, and the rest.

    Candidates are returned as ``doc`` and a ``row`` struct to avoid column name collisions.
    Unmatched rows keep their schema and are never shuffled.
    """
    keyed_docs = docs.select(_doc_key(), F.struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(keyed_docs, doc_keys, ["doc"])
    return candidates, unmatched.select("row.*")


def filter_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return a materialized table's duplicate-key rows, with per-key ``count`` and aggregates."""
    key_stats = df.groupBy(*keys).agg(F.count("*").alias("count"), *agg_exprs)
    return df.join(materialize(key_stats.filter(F.col("count") > 1)), list(keys))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough."""
    return F.broadcast(df) if fits_broadcast(df) else df


def stored(transform: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transform to materialize its result and clean up its intermediate tables."""

    @wraps(transform)
    def wrapper(input_df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_dir(input_df.sparkSession)
        with scratch_scope():
            result = transform(input_df, *args, **kwargs)
            result.write.mode("append").parquet(output_dir)
        return input_df.sparkSession.read.schema(result.schema).parquet(output_dir)

    return wrapper
