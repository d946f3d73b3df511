"""Near-duplicate detection with SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index maps (position, byte) to a posting list of fingerprints. Pairs that co-occur in at least
``8 - d`` lists become candidates, and their Hamming distance is verified.

A single global index would put 1/256 of the corpus in every posting list, so it is partitioned into
*buckets*. At least half of the matching bytes, rounded up, fall in the same half of the
fingerprint. A bucket holds the fingerprints that match on one such combination of bytes and indexes
their remaining bytes, so every near-duplicate pair shares a bucket. Identical fingerprints are
indexed once.

An oversized bucket is split further: the bits in which its fingerprints differ are assigned
round-robin to ``d + 1`` bands, and a near-duplicate pair matches in at least one of them. The final
buckets are covered by tiles of bounded size, and each tile emits a spanning forest instead of all
its pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.arrays import (
    Batches,
    flatten_lists,
    slice_by_size,
    concat_ranges,
    find_runs,
)
from orderloom.llm.components import connected_components, find_local_roots
from orderloom.llm.joins import select_keyed_texts, split_by_doc_keys, stored
from orderloom.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_SIZE = 256
MAX_BUCKET_SIZE = 4096

_FINGERPRINT_BYTES = 8
_BUCKET_KEY = ["mask", "section"]
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**19


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed long.

    The text is ASCII-lowercased and split on ASCII whitespace. Each shingle of ``shingle_words``
    words, or the whole text if it is shorter, is hashed with XXH64. A fingerprint bit is set if it
    is set in more than half of the hashes. Returns 0 for a null text or one without words.
    """

    def hash_texts(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _simhash(value.as_py() or b"", shingle_words)
            for value in texts.cast(pa.binary())
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    return F.arrow_udf(hash_texts, "long")(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words all have fingerprint 0 and so form
    a group. Null ids are included, but ``component_id`` is null only if the group has no other id.
    Duplicate rows each produce an output row, and other input columns are ignored.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept. Ties are broken by row content.
    """
    duplicates = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        F.col("size") > 1
    )
    matched_docs, unique_docs = split_by_doc_keys(docs, duplicates)
    keys_to_drop = materialize(
        duplicates.filter(F.col("doc") != F.col("first")).select("doc").distinct()
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    deduplicated = (
        matched_docs.join(keys_to_drop, "doc", "left_anti")
        .groupBy("doc")
        .agg(canonical_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


@stored
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``doc`` and its ``fingerprint``, with its group's ``size`` and ``first`` doc."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(select_keyed_texts(docs).select("doc", fingerprint_col))
    nulls_last = F.struct(F.isnull("doc.doc_id"), "doc")
    agg_exprs = F.min(nulls_last)["doc"].alias("doc"), F.sum("size").alias("size")
    fingerprints = materialize(
        hashed_docs.withColumn("size", F.lit(1)).groupBy("fingerprint").agg(*agg_exprs)
    )

    labels = connected_components(find_spanning_edges(fingerprints, max_distance))
    labelled = materialize(
        fingerprints.join(
            labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("label", F.coalesce("label", "fingerprint"))
    )
    groups = materialize(
        labelled.groupBy("label").agg(*agg_exprs).withColumnRenamed("doc", "first")
    )
    fingerprint_groups = (
        labelled.select("fingerprint", "label").join(groups, "label").drop("label")
    )
    return hashed_docs.join(fingerprint_groups, "fingerprint")


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connected components as all near-duplicate pairs.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. ``tile_size`` and
    ``max_bucket_size`` affect only performance.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError("Shared bytes can vouch for distances from 0 to 6 only.")
    min_matching_bytes = _FINGERPRINT_BYTES - max_distance
    num_key_bytes = (min_matching_bytes + 1) // 2
    masks = [
        int.from_bytes(
            [255 * (pos in key_positions) for pos in range(_FINGERPRINT_BYTES)],
            "little",
            signed=True,
        )
        for half in (range(4), range(4, 8))
        for key_positions in combinations(half, num_key_bytes)
    ]
    entries = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    entries = entries.withColumn(
        "section", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )

    num_strips = F.ceil(F.col("count") / tile_size)
    strip_id = F.pmod(F.xxhash64("fingerprint"), num_strips)
    tiles = (
        _split_oversized_buckets(entries, max_distance + 1, max_bucket_size)
        .withColumn("strip", F.explode(F.sequence(F.lit(0), num_strips - 1)))
        .groupBy(
            *_BUCKET_KEY, F.least(strip_id, "strip"), F.greatest(strip_id, "strip")
        )
        # Sort so that a retried task emits the same spanning forest.
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("prints"))
    )

    def find_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["prints"].value_lengths().to_numpy().astype(np.int64)
            for row_slice in slice_by_size(sizes**2, _PAIR_BATCH_SIZE):
                yield _find_edges_in_tiles(
                    batch[row_slice], min_matching_bytes - num_key_bytes, max_distance
                )

    return tiles.select("mask", "prints").mapInArrow(find_edges, "one long, other long")


def _split_oversized_buckets(
    entries: DataFrame, num_bands: int, max_bucket_size: int
) -> DataFrame:
    """Split buckets until none is oversized, and return the entries with their bucket's ``count``.

    Singleton buckets are dropped. Each split fixes one band of the differing bits, so only a few
    iterations are needed.
    """
    differing_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("differing")
    )
    needs_split = (F.col("count") > max_bucket_size) & (
        F.bit_count("differing") >= num_bands
    )
    results = []
    sub_bucket = F.xxhash64(
        "section", "hand", F.col("fingerprint").bitwiseAND(F.col("hand"))
    )
    while True:
        bucket_stats = entries.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("count"), differing_bits
        )
        buckets = materialize(bucket_stats.filter(F.col("count") > 1))
        results.append(
            entries.join(buckets.filter(~needs_split).drop("differing"), _BUCKET_KEY)
        )
        oversized = buckets.filter(needs_split).select(
            *_BUCKET_KEY, _split_bits_round_robin(F.col("differing"), num_bands)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, results)
        banded_entries = entries.join(oversized, _BUCKET_KEY).withColumn(
            "hand", F.explode("hands")
        )
        entries = materialize(
            banded_entries.select("fingerprint", "mask", sub_bucket.alias("section"))
        )


def _split_bits_round_robin(bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across an array of ``num_bands`` masks."""
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.getbit(bits, pos) == 1
    )

    def build_mask(band: Column) -> Column:
        band_positions = F.filter(positions, lambda _, index: index % num_bands == band)
        values = F.transform(
            band_positions, lambda pos: F.call_function("shiftleft", one, pos)
        )
        return F.aggregate(values, zero, lambda acc, value: acc.bitwiseOR(value))

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_mask).alias(
        "hands"
    )


def _find_edges_in_tiles(
    tiles: pa.RecordBatch, min_matches: int, max_distance: int
) -> pa.RecordBatch:
    fingerprints, sizes = flatten_lists(tiles["prints"])
    tile_ids = np.repeat(np.arange(len(sizes)), sizes)
    masks = tiles["mask"].to_numpy()[tile_ids]

    candidates = []
    for shift in range(0, 64, 8):
        indexed = np.flatnonzero((masks >> shift & 255) == 0)
        index_keys = tile_ids[indexed] << 8 | fingerprints[indexed] >> shift & 255
        order = np.argsort(index_keys, kind="stable")
        postings, (starts, lengths) = indexed[order], find_runs(index_keys[order])
        next_pos = np.arange(1, len(order) + 1)
        pair_counts = np.repeat(starts + lengths, lengths) - next_pos
        candidates.append(
            np.repeat(postings, pair_counts) * len(fingerprints)
            + postings[concat_ranges(next_pos, pair_counts)]
        )

    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    src, dst = np.divmod(pairs[match_counts >= min_matches], len(fingerprints))
    within_distance = (
        np.bitwise_count((fingerprints[src] ^ fingerprints[dst]).view(np.uint64))
        <= max_distance
    )
    roots = fingerprints[
        find_local_roots(src[within_distance], dst[within_distance], len(fingerprints))
    ]
    is_non_root = roots != fingerprints
    endpoints = (
        np.minimum(roots, fingerprints)[is_non_root],
        np.maximum(roots, fingerprints)[is_non_root],
    )
    return pa.record_batch(list(endpoints), ["one", "other"])
