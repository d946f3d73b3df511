"""Detect benchmark contamination in training documents using winnowing.

Both sides keep the minimum k-gram hash of every sliding window, so any shared window yields a
shared fingerprint. The sides are joined on fingerprint, and each candidate match is extended by
comparing the actual words. A hash collision can therefore cost time but never changes the result.
Only documents with a fingerprint match are shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import slice_texts_by_bytes
from orderloom.llm.joins import (
    broadcast_if_small,
    select_keyed_texts,
    split_by_doc_keys,
    stored,
)
from orderloom.llm.winnowing import (
    build_anchor_bloom_filter,
    extend,
    merge_spans,
    winnow,
    with_segment_words,
    count_span_words,
)
from orderloom.llm.words import ALPHANUMERIC_TOKENIZER, Words
from orderloom.runtime import materialize

WINDOW_WORDS = 13
SEED_WORDS = 8
MIN_HIT_PERCENT = 5


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return benchmark overlap metrics for each row of ``docs``.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``spans`` (null if nothing
    matches) and ``contaminated``, which is true when at least one word and at least
    ``min_hit_percent`` percent of all words match. A null or empty text has no words and is not
    contaminated. Other input columns are ignored.
    """
    word_counts = select_keyed_texts(docs).select(
        "doc", _word_count("text").alias("n_words")
    )
    return (
        word_counts.join(
            benchmark_overlaps(docs, benchmark, window_words), "doc", "left"
        )
        .select(
            "doc.doc_id",
            "n_words",
            count_span_words("spans").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "spans",
        )
        .withColumn("contaminated", _is_contaminated(min_hit_percent))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``measure_contamination`` would flag, keeping all columns."""
    overlaps = benchmark_overlaps(docs, benchmark, window_words)
    candidates, unmatched = split_by_doc_keys(docs, overlaps)
    measured = candidates.join(overlaps, "doc", "left").withColumns(
        {"n_words": _word_count("row.text"), "n_hit": count_span_words("spans")}
    )
    return unmatched.union(
        measured.filter(~_is_contaminated(min_hit_percent)).select("row.*")
    )


@stored
def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc``, ``spans`` and ``item_ids`` for each document containing a benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters; A-Z are lowercased. A window
    is ``window_words`` consecutive words of a ``benchmark`` text, or the whole text if shorter.
    Items without words match nothing. ``item_ids`` is deduplicated; an item with a null
    ``item_id`` is matched but not listed.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive.")
    texts = select_keyed_texts(docs)
    item_segments = _fingerprint_benchmark_items(benchmark, window_words)
    window_sizes = [
        row.span for row in item_segments.select("span").distinct().take(window_words)
    ]
    candidates = winnow(
        texts,
        ALPHANUMERIC_TOKENIZER,
        window_sizes,
        SEED_WORDS,
        build_anchor_bloom_filter(item_segments),
    )

    item_segments, join_keys = broadcast_if_small(item_segments), ["span", "anchor"]
    hits = materialize(
        candidates.join(item_segments.select(join_keys), join_keys, "left_semi")
    )
    anchor_position = F.col("start") + F.col("lead")
    matches = materialize(
        extend(
            with_segment_words(hits, texts, ALPHANUMERIC_TOKENIZER).join(
                item_segments, join_keys
            )
        )
        .filter(F.col("left") + F.col("right") >= F.col("span"))
        .select(
            "doc",
            "item_id",
            (anchor_position - F.col("left")).alias("start"),
            (anchor_position + F.col("right")).alias("end"),
        )
    )
    doc_items = matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return merge_spans(matches.drop("item_id").distinct()).join(doc_items, "doc")


@stored
def _fingerprint_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Winnow each benchmark item at its own window size and return the fingerprinted segments."""
    item_docs = benchmark.select(
        "item_id", "text", F.xxhash64("item_id").alias("doc_id")
    )
    window_size = F.least(_word_count("text"), F.lit(window_words))
    items = materialize(
        select_keyed_texts(item_docs, "item_id")
        .withColumn("span", window_size)
        .distinct()
    )
    size_rows = (
        items.filter(F.col("span") > 0).select("span").distinct().take(window_words)
    )

    texts = items.select("doc", "text")
    all_segments = winnow(
        texts, ALPHANUMERIC_TOKENIZER, [row.span for row in size_rows], SEED_WORDS
    )
    item_segments = materialize(all_segments.join(items.drop("text"), ["doc", "span"]))
    return with_segment_words(item_segments, texts, ALPHANUMERIC_TOKENIZER).select(
        "span",
        "anchor",
        "item_id",
        F.col("words").alias("other_words"),
        F.col("lead").alias("other_lead"),
    )


def _is_contaminated(min_hit_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
    )


def _word_count(column: str) -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        counts = [
            Words(texts[chunk], ALPHANUMERIC_TOKENIZER).counts
            for chunk in slice_texts_by_bytes(texts)
        ]
        return pa.array(np.concatenate(counts))

    return F.arrow_udf(count_words, "long")(F.col(column).cast("string"))
