"""Exact nearest neighbours by inner product, selected with distributed histograms.

Queries are processed in blocks of bounded size and scored against every candidate. The full score
matrix is never stored or shuffled. Each pass only aggregates, per query, a histogram of the range
that contains the k-th best score, and narrows that range 256-fold. Once it is a single value, a
final pass keeps the candidates at or above that threshold.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.arrays import Batches, flatten_lists, concat_ranges
from orderloom.operators.ranking import add_row_number
from orderloom.runtime import materialize, create_scratch_dir, scratch_scope

QUERY_BLOCK_SIZE = 4096

_BIN_BITS = 8
_NUM_BINS = 2**_BIN_BITS
_SCORE_BATCH_SIZE = 2**20
_MAX_SCORE = 2**63 - 1
_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score long"


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    all_finite = F.forall(embedding, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    query_block_size: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer array ``vector``; other columns are ignored. A query
    never matches its own id and gets all candidates if there are fewer than ``k``. Ties go to the
    smaller id. Rows with a null id, vector or component are dropped. Queries are deduplicated,
    while duplicate candidates are ranked separately. Shorter vectors are zero-padded, and scores
    that overflow 64 bits saturate. At most ``query_block_size`` vectors are broadcast at a time.
    """
    if min(k, query_block_size) < 1:
        raise ValueError("k and block_queries must be positive.")
    spark = queries.sparkSession
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        candidates = materialize(_filter_valid_vectors(candidates))
        queries = materialize(
            add_row_number(
                _filter_valid_vectors(queries).distinct(), ["vec_id", "vector"], "no"
            )
        )
        # Cauchy-Schwarz bound on the absolute score, with a margin for rounding error.
        score_bound = min(
            int(1.001 * _max_norm(queries) * _max_norm(candidates)) + 1, _MAX_SCORE
        )
        for start in range(1, queries.count() + 1, query_block_size):
            rows = queries.filter(
                F.col("no").between(start, start + query_block_size - 1)
            ).toArrow()
            vectors = _to_matrix(rows["vector"].combine_chunks())
            query_block = spark.sparkContext.broadcast(
                (rows["vec_id"].to_numpy(), vectors, score_bound)
            )
            matches = _filter_top_k_candidates(
                candidates, query_block, _find_kth_scores(candidates, query_block, k), k
            )
            _rank_matches(matches, k).write.mode("append").parquet(output_dir)
            query_block.destroy()
    return spark.read.schema(_NEIGHBOURS_SCHEMA).parquet(output_dir)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )


def _max_norm(vectors: DataFrame) -> float:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return math.sqrt(vectors.agg(F.max(squared_norm)).first()[0] or 0)


def _find_kth_scores(
    candidates: DataFrame, query_block: Broadcast, k: int
) -> np.ndarray:
    """Return each query's k-th best unsigned score, or 0 if it has fewer than ``k`` candidates."""
    query_ids, _, score_bound = query_block.value
    prefixes = np.zeros(len(query_ids), np.uint64)
    bin_desc_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        prefixes = prefixes << _BIN_BITS
        kth_bins = (
            _build_score_histograms(candidates, query_block, prefixes, shift, k)
            .withColumn("reached", F.sum("count").over(bin_desc_window))
            .filter(F.col("reached") >= k)
            .groupBy("query")
            .agg(F.max("bin").alias("bin"))
            .toArrow()
        )
        prefixes[kth_bins["query"].to_numpy()] += (
            kth_bins["bin"].to_numpy().astype(np.uint64)
        )
    return prefixes


def _build_score_histograms(
    candidates: DataFrame,
    query_block: Broadcast,
    prefixes: np.ndarray,
    shift: int,
    k: int,
) -> DataFrame:
    """Bin ``unsigned_score >> shift`` from each query's prefix up, with a final overflow bin."""

    def count_bins(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(prefixes), _NUM_BINS + 1), np.int64)
        for _, unsigned_scores, non_self_mask in _iter_score_tiles(
            batches, query_block
        ):
            high_bits = unsigned_scores >> shift
            query_idx, candidate_idx = np.nonzero(
                non_self_mask & (high_bits >= prefixes[:, None])
            )
            bins = np.minimum(
                high_bits[query_idx, candidate_idx] - prefixes[query_idx], _NUM_BINS
            ).astype(np.int64)
            np.add.at(counts.ravel(), query_idx * (_NUM_BINS + 1) + bins, 1)
        # Prune the lower bins: the global k-th best score is at least this partition's k-th best.
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bins = np.nonzero((counts > 0) & (counts_above < k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "count": counts[query_idx, bins]}
        )

    partial_counts = candidates.mapInArrow(
        count_bins, "query long, bin long, count long"
    )
    return partial_counts.groupBy("query", "bin").agg(F.sum("count").alias("count"))


def _filter_top_k_candidates(
    candidates: DataFrame, query_block: Broadcast, kth_scores: np.ndarray, k: int
) -> DataFrame:
    """Keep candidates above each query's k-th score, plus each task's ``k`` smallest tied ids.

    Each task therefore emits fewer than ``2 * k`` rows per query, however many duplicates tie.
    """

    def filter_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        query_ids, _, score_bound = query_block.value

        def build_match_batch(
            query_idx: np.ndarray, ids: np.ndarray, unsigned_scores: np.ndarray
        ) -> pa.RecordBatch:
            columns = [
                query_idx,
                query_ids[query_idx],
                ids,
                (unsigned_scores - np.uint64(score_bound)).view(np.int64),
            ]
            return pa.record_batch(columns, ["query", "query_id", "vec_id", "score"])

        ties = np.empty((2, 0), np.int64)
        for ids, unsigned_scores, non_self_mask in _iter_score_tiles(
            batches, query_block
        ):
            query_idx, candidate_idx = np.nonzero(
                non_self_mask & (unsigned_scores > kth_scores[:, None])
            )
            yield build_match_batch(
                query_idx, ids[candidate_idx], unsigned_scores[query_idx, candidate_idx]
            )
            tie_mask = non_self_mask & (unsigned_scores == kth_scores[:, None])
            query_idx, candidate_idx = np.nonzero(
                tie_mask & (tie_mask.cumsum(axis=1) <= k)
            )
            ties = _smallest_ids_per_query(
                np.hstack([ties, [query_idx, ids[candidate_idx]]]), k
            )
        yield build_match_batch(*ties, kth_scores[ties[0]])

    return candidates.mapInArrow(
        filter_partition, "query long, query_id long, vec_id long, score long"
    )


def _smallest_ids_per_query(pairs: np.ndarray, k: int) -> np.ndarray:
    """Keep the ``k`` smallest ids per query. ``pairs`` has two rows: query indices, then ids."""
    pairs = pairs[:, np.lexsort(pairs[::-1])]
    return pairs[:, np.arange(pairs.shape[1]) - np.searchsorted(pairs[0], pairs[0]) < k]


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    top_matches = matches.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _iter_score_tiles(
    batches: Batches, query_block: Broadcast
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each candidate tile's sorted ids, unsigned scores and a mask excluding self-matches.

    An unsigned score is the score plus the score bound. Scores and mask have one row per query.
    """
    query_ids, queries, score_bound = query_block.value
    tile_size = max(1, _SCORE_BATCH_SIZE // max(queries.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, tile_size):
            tile = batch.slice(start, tile_size).sort_by("vec_id")
            ids = tile["vec_id"].to_numpy()
            vectors = _to_matrix(tile["vector"], queries.shape[1])
            unsigned_scores = _exact_inner_products(queries, vectors).view(
                np.uint64
            ) + np.uint64(score_bound)
            yield ids, unsigned_scores, query_ids[:, None] != ids


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if every sum fits in 53 bits, else Python ints."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ vectors.astype(object).T
    return products.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros(
        (len(lengths), lengths.max() if width is None else width), np.int64
    )
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = concat_ranges(0, lengths)
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix
