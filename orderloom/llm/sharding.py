"""Range-partition a corpus into shards of equal byte size using sampled split points.

Records are sorted by a key made of the text hash followed by the document id. Keys are sampled with
probability proportional to size, and the resulting ranges are measured exactly. A range is
oversized if it is too large for a file or too coarse for a quantile it contains; such ranges are
resampled and split again. Planning reads only keys and sizes, so the texts are shuffled only once.
"""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.functions.aggregates import sum_or_zero
from orderloom.llm.arrays import lengths_to_offsets
from orderloom.llm.joins import text
from orderloom.runtime import materialize, scratch_scope

RECORD_OVERHEAD_BYTES = 8
FILE_BYTES = 256 * 1024**2
TOLERANCE = 0.01
# Above this count, the file size increases instead. This bounds the broadcast range table.
MAX_FILES = 100_000

_SAMPLES_PER_RANGE = 32
_MAX_SAMPLES_PER_ROUND = 100_000
_RANGES_PER_FILE = 2
_HEX_DIGITS = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of a record's text (0 for null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length(text()), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    num_shards: int,
    file_bytes: int = FILE_BYTES,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Write ``docs`` to a new ``output_dir`` as Parquet partitioned by shard, and read them back.

    Adds or replaces the columns ``shard`` (zero-based) and ``slot`` (the contiguous, zero-based row
    index within the shard). Each boundary deviates by at most ``tolerance`` times the shard size or
    half a record, whichever is larger, so few or very large records can leave shards empty.
    Identical texts are adjacent and share a shard where the tolerance allows. Null ids and texts
    are treated like any other value, and rows with the same id and text stay together. Each task
    writes about ``file_bytes``.
    """
    if min(num_shards, file_bytes) < 1:
        raise ValueError("shards and file_bytes must be positive.")
    spark = docs.sparkSession
    key = F.concat(
        _to_padded_hex(F.xxhash64(text())), _to_padded_hex(F.col("doc_id").cast("long"))
    ).alias("key")
    with scratch_scope():
        agg_exprs = F.sum(record_size()).alias("size"), F.count("*").alias("rows")
        keys = materialize(docs.groupBy(key).agg(*agg_exprs))
        file_bytes = max(
            file_bytes, keys.agg(sum_or_zero("size")).first()[0] // MAX_FILES
        )
        ranges = _compute_key_ranges(keys, num_shards, file_bytes, tolerance)
    parts = _merge_ranges_into_parts(
        ranges, _assign_ranges_to_shards(ranges, num_shards, tolerance), file_bytes
    )

    keyed_rows = docs.drop("shard", "slot").select(key, F.struct("*").alias("row"))
    assigned_rows = keyed_rows.withColumn(
        "place", _lookup_key_range(spark, parts)
    ).select("key", "row", "place.*")
    part_row_number = F.row_number().over(
        Window.partitionBy("shard", "part").orderBy("key")
    )
    sharded = (
        assigned_rows.repartitionById(max(len(parts), 1), F.col("part"))
        .withColumn("slot", F.col("first_slot") + part_row_number - 1)
        .select("row.*", "slot", "shard")
    )
    sharded.write.partitionBy("shard").parquet(output_dir)
    return spark.read.schema(sharded.schema).parquet(output_dir)


def _to_padded_hex(number: Column) -> Column:
    return F.lpad(F.coalesce(F.hex(number), F.lit("")), _HEX_DIGITS, "0")


def _compute_key_ranges(
    keys: DataFrame, num_shards: int, file_bytes: int, tolerance: float
) -> pd.DataFrame:
    """Split the keys into ranges until none is oversized.

    Returns each range's ``lowest`` and ``highest`` key, ``size`` and ``rows``. There are a few
    dozen ranges per shard and a few per file, regardless of the record count.
    """
    split_points = {""}
    for iteration in count():
        lower_bounds = pd.DataFrame(
            {"lowest": sorted(split_points), "range": range(len(split_points))}
        )
        keys_with_range = keys.withColumn(
            "range", _lookup_key_range(keys.sparkSession, lower_bounds)["range"]
        )
        range_stats = keys_with_range.groupBy("range").agg(
            F.min("key").alias("lowest"),
            F.max("key").alias("highest"),
            F.sum("size").alias("size"),
            F.sum("rows").alias("rows"),
        )
        ranges = range_stats.toArrow().sort_by("range").to_pandas()
        oversized = ranges[_is_oversized(ranges, num_shards, file_bytes, tolerance)]
        if oversized.empty:
            return ranges

        num_files = int(oversized["size"].sum()) // file_bytes
        sample_size = _SAMPLES_PER_RANGE * num_shards + 2 * _RANGES_PER_FILE * num_files
        range_flags = lower_bounds.assign(
            overfull=lower_bounds["range"].isin(oversized["range"])
        )
        candidate_keys = keys.where(
            _lookup_key_range(keys.sparkSession, range_flags)["overfull"]
        )
        sampled_keys = _weighted_sample(
            candidate_keys, min(sample_size, _MAX_SAMPLES_PER_ROUND), iteration
        )
        text_hashes = (key[:_HEX_DIGITS] for key in sampled_keys)
        split_points = {
            *ranges["lowest"],
            *oversized["highest"],
            *sampled_keys,
            *text_hashes,
        }


def _is_oversized(
    ranges: pd.DataFrame, num_shards: int, file_bytes: int, tolerance: float
) -> pd.Series:
    edges = lengths_to_offsets(ranges["size"].to_numpy())
    shard_bytes = max(edges[-1], 1) / num_shards
    contains_quantile = np.floor(edges[:-1] / shard_bytes) + 1 < edges[1:] / shard_bytes
    too_coarse = contains_quantile & (ranges["size"] > tolerance * shard_bytes)
    too_large = ranges["size"] > file_bytes / _RANGES_PER_FILE
    return (too_coarse | too_large) & (ranges["lowest"] != ranges["highest"])


def _weighted_sample(keys: DataFrame, sample_size: int, seed: int) -> list[str]:
    """Sample keys without replacement, weighted by size (Efraimidis and Spirakis, 2006)."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) + 1) / 2**53
    scored_keys = keys.select("key", (-F.log(uniform) / F.col("size")).alias("time"))
    return [row.key for row in scored_keys.orderBy("time", "key").take(sample_size)]


def _assign_ranges_to_shards(
    ranges: pd.DataFrame, num_shards: int, tolerance: float
) -> np.ndarray:
    """Return the shard id of each range, splitting at the range edge nearest each quantile.

    An edge between different texts is preferred if it is within the tolerance.
    """
    edges = lengths_to_offsets(ranges["size"].to_numpy())
    quantiles = edges[-1] / num_shards * np.arange(1, num_shards)
    is_new_text = (
        ranges["lowest"].str[:_HEX_DIGITS]
        != ranges["highest"].str[:_HEX_DIGITS].shift()
    )
    text_edges = _find_nearest_edges(edges[np.append(is_new_text, True)], quantiles)
    within_tolerance = (
        np.abs(text_edges - quantiles) <= tolerance * edges[-1] / num_shards
    )
    boundaries = np.sort(
        np.where(within_tolerance, text_edges, _find_nearest_edges(edges, quantiles))
    )
    return np.searchsorted(boundaries, edges[:-1], side="right").astype(np.int32)


def _find_nearest_edges(edges: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return edges[np.searchsorted((edges[:-1] + edges[1:]) / 2, targets)]


def _merge_ranges_into_parts(
    ranges: pd.DataFrame, shard_ids: np.ndarray, file_bytes: int
) -> pd.DataFrame:
    """Merge consecutive ranges within each shard into parts of about ``file_bytes``."""
    range_stats = ranges[["size", "rows"]]
    offsets = range_stats.groupby(shard_ids).cumsum() - range_stats
    parts = ranges.assign(
        shard=shard_ids, file=offsets["size"] // file_bytes, first_slot=offsets["rows"]
    )
    parts = parts.drop_duplicates(["shard", "file"])[["lowest", "shard", "first_slot"]]
    return parts.assign(part=np.arange(len(parts), dtype=np.int32))


def _lookup_key_range(spark: SparkSession, ranges: pd.DataFrame) -> Column:
    """Find the last range with ``lowest <= key`` and return its other columns as a struct.

    ``ranges`` must be sorted by ``lowest``.
    """
    values = pa.RecordBatch.from_pandas(
        ranges.drop(columns="lowest"), preserve_index=False
    )
    broadcast_ranges = spark.sparkContext.broadcast(
        (ranges["lowest"].to_numpy("S"), values)
    )

    def lookup_ranges(keys: pa.Array) -> pa.Array:
        lower_bounds, values = broadcast_ranges.value
        key_bytes = keys.to_numpy(zero_copy_only=False).astype("S")
        return values.take(
            np.searchsorted(lower_bounds, key_bytes, side="right") - 1
        ).to_struct_array()

    return F.arrow_udf(lookup_ranges, from_arrow_schema(values.schema))("key")
