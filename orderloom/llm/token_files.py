"""Store the token ids of a corpus as grammar-compressed shards with random access.

The ids of all documents, in ``doc_id`` order, form one stream. It is split at document boundaries
into shards of about a million ids, each compressed with Re-Pair. A folder holds two Parquet tables:

``shards``  One row per shard: its ``part``, its ``start`` within that part and its ``n_tokens``;
            ``doc_ids`` and ``doc_lengths``; the grammar (``alphabet``, ``lefts``, ``rights`` and
            the expansion ``lengths``); and the compressed ``sequence``. Binary columns hold a
            one-byte bit width, then bit-packed unsigned integers of that width, lowest bit first.
``parts``   One row per write task: ``part`` and ``part_start``, its offset in the stream.
            It is written last, so its presence marks the folder as complete.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from orderloom.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    slice_by_size,
    split_text_batches,
    slice_texts_by_bytes,
)
from orderloom.llm.chunks import (
    ENCODING_BLOCK_BYTES,
    ChunkEncoder,
    pack_ids,
    to_python_strings,
    merge_adjacent_chunks,
    unpack_ids,
)
from orderloom.llm.grammar import Grammar, compress
from orderloom.llm.joins import broadcast_if_small, limit_arrow_batch_size, text
from orderloom.sources import files

SHARD_TOKENS = 2**20
PART_BYTES = 64 * 1024**2

_SHARDS_SCHEMA = (
    "part int, start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet long, lefts binary, rights binary, lengths binary, sequence binary"
)
_PARTS_SCHEMA = "part int, part_start long"
_ENCODE_BATCH_BYTES = 2**15


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize ``docs`` with a local ``tokenizers`` file and write the shards to a new ``folder``.

    The only special token added is ``eos_id``, appended to every document, so a null or empty text
    has one token. Null ids sort first, rows with the same id are ordered deterministically, and
    other columns are ignored. Each task processes about ``part_bytes`` of text.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), text())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks_per_core = (
        total_bytes // (part_bytes * spark.sparkContext.defaultParallelism) + 1
    )

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        encoder = _build_text_encoder(tokenizer_json.value)
        start = 0
        for batch in split_text_batches(batches, ENCODING_BLOCK_BYTES):
            ids, offsets = unpack_ids(encoder(batch["text"]))
            ids = np.insert(ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            target_shard_size = -(-len(ids) // -(-len(ids) // shard_tokens))
            for doc_slice in slice_by_size(lengths, target_shard_size):
                shard_token_ids, ids = np.split(ids, [lengths[doc_slice].sum()])
                yield _build_shard_batch(
                    batch[doc_slice], start, lengths[doc_slice], shard_token_ids
                )
                start += len(shard_token_ids)

    sort_keys = "doc_id", F.xxhash64("text")
    shards = (
        texts.repartitionByRange(
            tasks_per_core * spark.sparkContext.defaultParallelism, *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode, _SHARDS_SCHEMA)
    )
    # Rows are large, so use small row groups to limit the batch size on read.
    parquet_options = {
        "parquet.block.size": 2**23,
        "parquet.page.size.row.check.min": 1,
    }
    shards.write.options(**parquet_options).parquet(
        files.join(folder, "shards"), compression="none"
    )

    part_sizes = (
        _read_shards(spark, folder).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        files.join(folder, "parts")
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, one little-endian uint32 per token: use ``numpy.frombuffer(ids, "<u4")``.
    """

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        _decompress_shard(shard, 0, shard["n_tokens"]), offsets
                    ),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return _read_shards_with_global_offsets(spark, folder).mapInArrow(decode, schema)


def read_tokens(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the stream range ``[start, stop)`` as one row of ``start`` and ``ids`` per shard.

    Only the shards and grammar rules that overlap the range are decoded.
    """

    def decode(batches: Batches) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start, local_stop = np.clip(
                np.array([start, stop]) - shard["start"], 0, shard["n_tokens"]
            )
            if local_start < local_stop:
                ids = _decompress_shard(shard, local_start, local_stop).tobytes()
                yield pa.record_batch(
                    {"start": [shard["start"] + local_start], "ids": [ids]}
                )

    first_part, last_part = (
        _read_parts(spark, folder)
        .agg(
            *(
                F.max(F.when(F.col("part_start") <= offset, F.col("part")))
                for offset in (start, stop)
            )
        )
        .first()
    )
    in_part_range = F.col("part").between(first_part or 0, last_part or 0)
    overlaps = (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    overlapping_shards = _read_shards_with_global_offsets(spark, folder).filter(
        in_part_range & overlaps
    )
    return overlapping_shards.mapInArrow(decode, "start long, ids binary")


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(files.join(folder, "shards"))


def _read_parts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PARTS_SCHEMA).parquet(files.join(folder, "parts"))


def _read_shards_with_global_offsets(spark: SparkSession, folder: str) -> DataFrame:
    parts = broadcast_if_small(_read_parts(spark, folder))
    shards = _read_shards(spark, folder).join(parts, "part")
    return shards.withColumn("start", F.col("part_start") + F.col("start"))


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.BinaryArray]:
    # Disable tokenizer threads: Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.BinaryArray:
        text_batches = (
            to_python_strings(texts[rows])
            for rows in slice_texts_by_bytes(texts, _ENCODE_BATCH_BYTES)
        )
        encoded_batches = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in text_batches
        )
        return pa.concat_arrays(
            [
                pack_ids([encoding.ids for encoding in batch])
                for batch in encoded_batches
            ]
        )

    if not _is_plain_byte_level_bpe(json.loads(tokenizer_json)):
        return encode
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(chunks: pa.Array) -> pa.BinaryArray:
        # The tokenizer is much faster on a few long strings, so merge the chunks and recover their
        # boundaries from the token byte lengths.
        ids, _ = unpack_ids(encode(merge_adjacent_chunks(chunks)))
        _, chunk_starts = flatten_strings(chunks)
        return to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), chunk_starts)
        )

    return ChunkEncoder(encode_chunks)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE: one character per byte, no token across a chunk boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(char in model["vocab"] for char in pre_tokenizers.ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[<|>\w]+", token["content"], re.ASCII)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _build_shard_batch(
    docs: pa.RecordBatch, start: int, doc_lengths: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    grammar, sequence = compress(ids)
    return pa.record_batch(
        {
            "part": docs["part"][:1],
            "start": [start],
            "n_tokens": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
            "doc_lengths": [doc_lengths],
            "alphabet": [grammar.alphabet],
            "lefts": [_pack_bits(grammar.lefts)],
            "rights": [_pack_bits(grammar.rights)],
            "lengths": [_pack_bits(grammar.lengths)],
            "sequence": [_pack_bits(sequence)],
        }
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _decompress_shard(shard: dict, start: int, stop: int) -> np.ndarray:
    rules = (_unpack_bits(shard[name]) for name in ("lefts", "rights", "lengths"))
    return Grammar(shard["alphabet"], *rules).expand(
        _unpack_bits(shard["sequence"]), start, stop
    )


def _pack_bits(values: np.ndarray) -> bytes:
    # Use at least eight bits so the padding in the last byte cannot be decoded as a value.
    width = max(int(values.max(initial=0)).bit_length(), 8)
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return bytes([width]) + np.packbits(bits[:, :width], bitorder="little").tobytes()


def _unpack_bits(packed: bytes) -> np.ndarray:
    width, payload = packed[0], packed[1:]
    int64_view = np.ndarray(len(payload), "<i8", payload + bytes(8), strides=(1,))
    bit_offsets = width * np.arange(8 * len(payload) // width)
    return int64_view[bit_offsets >> 3] >> (bit_offsets & 7) & (2**width - 1)
