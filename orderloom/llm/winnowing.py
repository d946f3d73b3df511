"""Winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and match extension.

In every window of ``span`` words, the k-gram with the minimum hash is selected as the *anchor*. The
selection depends only on the window's words, so equal windows have equal anchors. Adjacent windows
usually share an anchor; the words covered by all the windows that share it form its *segment*.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import Batches, concat_ranges, find_runs, split_text_batches
from orderloom.llm.words import PhraseHasher, WordTokenizer, Words
from orderloom.operators.skew import split_by_bloom_filter

FILTER_WORDS = 2**20

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_SEGMENTS_SCHEMA = (
    "doc struct<doc_id: long, text_hash: long>, span long, anchor long, digest long, "
    "start long, lead long, size long"
)


def winnow(
    texts: DataFrame,
    tokenizer: WordTokenizer,
    window_sizes: Sequence[int],
    seed_words: int,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per segment of the keyed ``texts``, for each of the ``window_sizes``.

    A segment has ``size`` words from word offset ``start``, with the hash ``digest``; ``lead`` of
    them precede its ``anchor`` of at most ``seed_words`` words. The optional ``bloom_filter``, from
    ``build_anchor_bloom_filter``, drops segments that cannot match.
    """

    def extract_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"], tokenizer)
            hasher = PhraseHasher(words.hashes())
            text_indices = words.owners()
            for window_size in window_sizes:
                if words.counts.max() < window_size:
                    continue
                anchors, positions, starts, sizes = _find_anchor_segments(
                    words, hasher, window_size, seed_words
                )
                selection = (
                    slice(None)
                    if bloom_filter is None
                    else _might_contain(bloom_filter.value, anchors)
                )
                starts, sizes, rows = (
                    starts[selection],
                    sizes[selection],
                    text_indices[starts[selection]],
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(rows),
                        "span": np.full(len(rows), window_size),
                        "anchor": anchors[selection].view(np.int64),
                        "digest": hasher(starts, sizes).view(np.int64),
                        "start": starts - words.firsts[rows],
                        "lead": positions[selection] - starts,
                        "size": sizes,
                    }
                )

    return texts.mapInArrow(extract_segments, _SEGMENTS_SCHEMA)


def _find_anchor_segments(
    words: Words, hasher: PhraseHasher, window_size: int, seed_words: int
) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and position, and the start and size of its segment."""
    gram_size = min(seed_words, window_size)
    positions = np.arange(len(words.starts) - gram_size + 1)
    hashes = hasher(positions, gram_size)

    # Pack the position into the low 32 bits so the minimum also gives the argmin, leftmost on ties.
    minima = hashes & ~_LOW_32_BITS_MASK | positions.view(np.uint64)
    covered = 1
    width = window_size - gram_size + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step

    window_starts = concat_ranges(
        words.firsts, np.maximum(words.counts - window_size + 1, 0)
    )
    argmins = (minima[window_starts] & _LOW_32_BITS_MASK).view(np.int64)
    run_starts, run_lengths = find_runs(argmins)
    return (
        hashes[argmins[run_starts]],
        argmins[run_starts],
        window_starts[run_starts],
        run_lengths + window_size - 1,
    )


def build_anchor_bloom_filter(segments: DataFrame) -> Broadcast:
    """Broadcast a fixed 8 MB Bloom filter with one bit per anchor. It has no false negatives."""
    bit_index = F.col("anchor").bitwiseAND(63).cast("int")
    slot = F.shiftright("anchor", 6).bitwiseAND(FILTER_WORDS - 1).alias("slot")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    used_slots = segments.groupBy(slot).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    bitmap = np.zeros(FILTER_WORDS, np.int64)
    bitmap[used_slots["slot"].to_numpy()] = used_slots["bits"].to_numpy()
    return segments.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def _might_contain(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    return (bitmap[(anchors >> 6) % FILTER_WORDS] >> (anchors & 63) & 1).astype(bool)


def with_segment_words(
    segments: DataFrame, texts: DataFrame, tokenizer: WordTokenizer
) -> DataFrame:
    """Add the space-joined ``words`` to materialized segments. Only their texts are shuffled."""
    segments_by_doc = segments.groupBy("doc").agg(
        F.collect_set(F.struct("*")).alias("wanted")
    )
    candidate_texts, _ = split_by_bloom_filter(texts, segments, ["doc"])
    column_names = [*segments.columns, "words"]

    def extract_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"], tokenizer)
            rows = batch["wanted"].flatten()
            doc_starts = np.repeat(
                words.firsts, batch["wanted"].value_lengths().to_numpy()
            )
            starts = rows.field("start").to_numpy()
            sizes = rows.field("size").to_numpy()
            yield pa.record_batch(
                [*rows.flatten(), words.phrases(doc_starts + starts, sizes)],
                column_names,
            )

    schema = segments.withColumn("words", F.lit(None).cast("string")).schema
    texts_with_segments = (
        candidate_texts.dropDuplicates(["doc"])
        .join(segments_by_doc, "doc")
        .select("text", "wanted")
    )
    return texts_with_segments.mapInArrow(extract_words, schema)


def extend(matches: DataFrame) -> DataFrame:
    """Compare ``words`` with ``other_words`` outwards from their anchors, word by word.

    The anchors are at word offsets ``lead`` and ``other_lead``. Adds ``left``, the number of
    matching words before the anchor, and ``right``, the number starting at its first word.
    """
    before, after = _split_at_anchor("words", "lead")
    other_before, other_after = _split_at_anchor("other_words", "other_lead")
    return matches.withColumns(
        {
            "left": _common_prefix_length(before, other_before),
            "right": _common_prefix_length(after, other_after),
        }
    )


def _split_at_anchor(words_col: str, lead_col: str) -> tuple[Column, Column]:
    words = F.split(words_col, " ")
    offset = F.col(lead_col).cast("int")
    return F.reverse(F.slice(words, 1, offset)), F.slice(
        words, offset + 1, F.octet_length(words_col)
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges into sorted ``spans`` per ``doc``."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .select("doc", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def count_span_words(spans_col: str) -> Column:
    """Count the words in an array of disjoint spans; 0 for null."""
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans_col, zero, lambda acc, span: acc + span.end - span.start),
        zero,
    )
