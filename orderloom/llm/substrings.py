"""Remove duplicate substrings from a corpus using seed-and-extend matching.

1. *Seed.* Every text is winnowed into segments, which are joined on their anchors. Most anchors
   occur only once; their segments contain no duplicates and are skipped.
2. *Extend.* Identical segments match in full and are deduplicated into one *variant*. Each variant
   is extended in both directions against its anchor's representative variant, so the pair count
   grows only linearly. If an anchor has further variants, the extensions not shared with the
   representative are compared in one pass by grouping on their hashes. No duplicate is missed, and
   no task has to collect all occurrences of an anchor.
3. *Merge.* Matches that reach the threshold are merged into maximal duplicate spans per document.

A false match requires a collision in both the 64-bit anchor and the 64-bit digest.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import slice_texts_by_bytes
from orderloom.llm.joins import (
    select_keyed_texts,
    filter_duplicate_keys,
    split_by_doc_keys,
    stored,
)
from orderloom.llm.winnowing import (
    extend,
    merge_spans,
    winnow,
    with_segment_words,
    count_span_words,
)
from orderloom.llm.words import WHITESPACE_TOKENIZER, Words
from orderloom.runtime import materialize

MIN_WORDS = 35
SEED_WORDS = 12

_VARIANT_KEY = ["anchor", "digest"]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    seed_words: int = SEED_WORDS,
    count_column: str = "n_removed",
) -> DataFrame:
    """Remove every occurrence of each duplicate substring from ``text``; see ``repeated_spans``.

    All rows and columns are preserved. ``count_column`` is added or replaced with the number of
    words removed. The remaining words keep their spacing, and texts without duplicates, including
    null and empty ones, are unchanged.
    """
    duplicate_spans = repeated_spans(docs, min_words, seed_words)
    matched_docs, unmatched_docs = split_by_doc_keys(
        docs.withColumn(count_column, F.lit(0).cast("long")), duplicate_spans
    )
    # Marked non-deterministic only so that a downstream filter on the text does not run it twice.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_from_texts, "string"
    ).asNondeterministic()
    cleaned_text = remove_spans_udf(F.col("row.text").cast("string"), "spans")
    row = (
        F.col("row")
        .withField("text", F.col("kept"))
        .withField(count_column, count_span_words("spans"))
    )
    cleaned_docs = (
        matched_docs.join(duplicate_spans, "doc", "left")
        .withColumn("kept", cleaned_text)
        .select(row.alias("row"))
    )
    return unmatched_docs.union(cleaned_docs.select("row.*"))


@stored
def repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return ``doc`` and ``spans``, the maximal word ranges covered by duplicate windows.

    A window is ``min_words`` consecutive words, split on ASCII whitespace. It is a duplicate if the
    same words occur at any other position, in the same text or another; duplicate rows match each
    other. Null, empty and shorter texts have no windows. Documents without duplicates are omitted.
    ``seed_words`` affects only performance.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("min_words and seed_words must be positive.")
    texts = select_keyed_texts(docs)
    seeds = _find_seed_matches(texts, min_words, seed_words)
    variants = materialize(
        seeds.groupBy(*_VARIANT_KEY, "lead", "size")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "start")).alias("example"),
        )
        .select(*_VARIANT_KEY, "lead", "size", "copies", "example.*")
    )
    anchor_pos = F.col("start") + F.col("lead")
    matched_spans = seeds.join(
        _compute_match_extents(variants, texts, min_words), _VARIANT_KEY
    ).select(
        "doc",
        (anchor_pos - F.col("left")).alias("start"),
        (anchor_pos + F.col("right")).alias("end"),
    )
    return merge_spans(matched_spans.distinct())


@stored
def _find_seed_matches(texts: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    segments = winnow(texts, WHITESPACE_TOKENIZER, [min_words], seed_words).drop("span")
    return filter_duplicate_keys(materialize(segments), ["anchor"]).drop("count")


@stored
def _compute_match_extents(
    variants: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Compute how far each variant's matches extend to the ``left`` and ``right`` of its anchor."""
    left, right = F.col("left"), F.col("right")
    pairs = _compare_to_representatives(variants.drop("copies"), texts, min_words)
    exact_matches = variants.filter(F.col("copies") > 1).select(
        *_VARIANT_KEY,
        F.col("lead").alias("left"),
        (F.col("size") - F.col("lead")).alias("right")
    )
    representative_matches = pairs.filter(left + right >= min_words).select(
        "anchor", F.explode(F.array("digest", "leader")).alias("digest"), left, right
    )
    unmatched = pairs.select(*_VARIANT_KEY, F.inline("unmatched"))
    extension_matches = filter_duplicate_keys(
        unmatched, ["anchor", "extension"]
    ).select(*_VARIANT_KEY, left, (min_words - left).alias("right"))
    matches = exact_matches.unionByName(representative_matches).unionByName(
        extension_matches
    )
    return matches.groupBy(*_VARIANT_KEY).agg(
        F.max(left).alias("left"), F.max(right).alias("right")
    )


@stored
def _compare_to_representatives(
    variants: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    candidates = materialize(
        filter_duplicate_keys(variants, ["anchor"], F.min("digest").alias("leader"))
    )
    segments = materialize(
        with_segment_words(candidates, texts, WHITESPACE_TOKENIZER).drop("doc", "start")
    )
    is_representative = F.col("digest") == F.col("leader")
    representatives = segments.filter(is_representative).select(
        "anchor", F.col("words").alias("other_words"), F.col("lead").alias("other_lead")
    )
    pairs = extend(segments.filter(~is_representative).join(representatives, "anchor"))
    unmatched = F.when(F.col("count") > 2, _unmatched_extensions(min_words))
    return pairs.select(
        *_VARIANT_KEY, "leader", "left", "right", unmatched.alias("unmatched")
    )


def _unmatched_extensions(min_words: int) -> Column:
    """Hash each ``min_words`` window at a variant's anchor that differs from the representative."""
    anchor_offset = F.col("lead")
    left_extents = F.filter(
        F.sequence(anchor_offset + min_words - F.col("size"), anchor_offset),
        lambda left: (left > F.col("left")) | (min_words - left > F.col("right")),
    )

    def hash_extensions(words: Column) -> Column:
        def hash_extension(left: Column) -> Column:
            window = F.slice(words, (anchor_offset - left + 1).cast("int"), min_words)
            return F.struct(left.alias("left"), F.xxhash64(window).alias("extension"))

        return F.transform(left_extents, hash_extension)

    # Passing the words as a lambda argument splits them once, not once per extension.
    return F.transform(F.array(F.split("words", " ")), hash_extensions)[0]


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned = []
    for row_slice in slice_texts_by_bytes(texts):
        words = Words(texts[row_slice], WHITESPACE_TOKENIZER)
        cleaned += [
            _remove_spans_from_text(words, *indexed_spans)
            for indexed_spans in enumerate(spans[row_slice].to_pylist())
        ]
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    return pa.array(cleaned, pa.binary(), mask=null_mask).view(pa.string())


def _remove_spans_from_text(
    words: Words, row_index: int, spans: list[dict] | None
) -> bytes:
    """Return the text at ``row_index`` with each span and its trailing whitespace removed."""
    first_word = words.firsts[row_index]
    offset = words.offsets[row_index]
    fragments = []
    for span in spans or ():
        fragments.append(words.data[offset : words.starts[first_word + span["start"]]])
        if span["end"] == words.counts[row_index]:
            return b"".join(fragments).rstrip()
        offset = words.starts[first_word + span["end"]]
    return b"".join([*fragments, words.data[offset : words.offsets[row_index + 1]]])
