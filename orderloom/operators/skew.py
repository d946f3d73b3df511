"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

These optimisations affect only the query plan, never the result.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024**2

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1_000
SAMPLE_FRACTION = 0.01

# Short fingerprints are cheap to shuffle. With a billion keys, about one in a thousand collides.
FINGERPRINT_BITS = 40

_FIELD_BYTES = 16
# The Bloom filter has two fields per word, so a full filter is exactly at the broadcast limit.
FILTER_WORDS = MAX_BROADCAST_BYTES // (2 * _FIELD_BYTES)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], with_nulls: bool = True
) -> Column | None:
    """Return a predicate matching keys too frequent for one task, or None if there are none.

    Frequencies are estimated from a 1% sample of the key columns. Only the 1,000 most frequent
    keys are included, so any other key holds at most about 0.1% of the rows.
    """
    fingerprint = F.xxhash64(*keys)
    sample_df = df.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    hot_keys = (
        (sample_df if with_nulls else sample_df.dropna())
        .groupBy(fingerprint.alias("fingerprint"))
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return fingerprint.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit, sizing strings and arrays by their length."""
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(("string", "array"))
    ]
    as_text = F.concat_ws(
        "", *(F.col(name).cast("string") for name in variable_width_columns)
    )
    row_bytes = F.octet_length(as_text) + _FIELD_BYTES * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join ``fact_df`` to a stored or materialised ``lookup_df`` that has one row per key.

    The lookup table is broadcast if it fits. Otherwise, hot keys use a broadcast join and the
    remaining keys use a sort-merge join.
    """
    return prepare_lookup_join(lookup_df, join_keys)(fact_df)


def prepare_lookup_join(
    lookup_df: DataFrame, join_keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``lookup_join`` function, checking the lookup table's size only once."""
    if fits_broadcast(lookup_df):
        return lambda fact_df: fact_df.join(
            F.broadcast(lookup_df), list(join_keys), "left"
        )
    return lambda fact_df: _skew_aware_merge_join(fact_df, lookup_df, list(join_keys))


def _skew_aware_merge_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    is_hot = find_hot_keys(fact_df, join_keys)
    if is_hot is None:
        return fact_df.join(lookup_df.hint("merge"), join_keys, "left")
    hot_df = fact_df.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), join_keys, "left"
    )
    return (
        fact_df.filter(~is_hot)
        .join(lookup_df.hint("merge"), join_keys, "left")
        .unionByName(hot_df)
    )


def split_by_bloom_filter(
    stored_df: DataFrame, increment_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored_df`` into rows that may share a key with ``increment_df`` and rows that cannot.

    The increment's keys go into a broadcast Bloom filter of at most ``FILTER_WORDS`` rows, so that
    most of ``stored_df`` need not be shuffled. The false positive rate climbs beyond roughly
    25 million keys, but there are never false negatives.
    """
    bloom_filter, slot, mask = _build_bloom_filter(increment_df, keys)
    bloom_filter = F.broadcast(bloom_filter)
    may_match = _might_contain(slot, mask)
    return stored_df.join(bloom_filter, may_match, "left_semi"), stored_df.join(
        bloom_filter, may_match, "left_anti"
    )


def build_key_prefilter(
    increment_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable Bloom filter that keeps only possible matches, as in ``split_by_bloom_filter``."""
    bloom_filter, slot, mask = _build_bloom_filter(increment_df, keys)
    bloom_filter = F.broadcast(materialize(bloom_filter, packed=True))
    return lambda stored_df: stored_df.join(
        bloom_filter, _might_contain(slot, mask), "left_semi"
    )


def build_duplicate_splitter(
    tables: Sequence[DataFrame], key: str
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits any of the ``tables`` into candidate duplicates and unique rows.

    Unique rows have a null key, or one that occurs only once across all the tables. Only key
    fingerprints are shuffled, and those that repeat are added to a Bloom filter.
    """
    fingerprint = F.shiftrightunsigned(F.xxhash64(key), 64 - FINGERPRINT_BITS).alias(
        "_fingerprint"
    )
    keys_df = reduce(DataFrame.union, (table.select(key) for table in tables))
    counts = keys_df.groupBy(
        F.when(F.isnotnull(key), fingerprint).alias("_fingerprint")
    ).count()
    bloom_filter, slot, mask = _build_bloom_filter(
        counts.filter(F.col("count") > 1), ["_fingerprint"]
    )
    bloom_filter = F.broadcast(materialize(bloom_filter))
    is_candidate = F.col("_word").bitwiseAND(mask).eqNullSafe(mask)

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        probed_df = df.select("*", fingerprint).join(
            bloom_filter, slot == F.col("_slot"), "left"
        )
        candidates_df = probed_df.filter(is_candidate)
        unique_df = probed_df.filter(~is_candidate)
        return candidates_df.select(*df.columns), unique_df.select(*df.columns)

    return split


def _build_bloom_filter(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column, Column]:
    """Return a Bloom filter as (``_slot``, ``_word``) rows, plus a key's slot and bitmask expressions."""
    fingerprint = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    slot = F.pmod(fingerprint, F.lit(FILTER_WORDS))
    bit_positions = (
        F.shiftright(fingerprint, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52, 58)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return (
        df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word")),
        slot,
        mask,
    )


def _might_contain(slot: Column, mask: Column) -> Column:
    return (slot == F.col("_slot")) & (F.col("_word").bitwiseAND(mask) == mask)
