"""Byte-level BPE tokenization from a rank table, backed by SentencePiece.

SentencePiece merges the highest-scoring adjacent pair, breaking ties leftmost first. With one
character per byte, the negated rank as the score and no normalization, this is equivalent to
rank-ordered byte-pair encoding. The model is serialized directly from the vocabulary, without training.

Token ids are packed as little-endian uint32 binary. Read them with ``numpy.frombuffer(ids, "<u4")``.
"""

import base64
import codecs
import struct
from collections.abc import Iterator, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderloom.llm.arrays import (
    Batches,
    to_binary_array,
    flatten_strings,
    lengths_to_offsets,
    split_text_batches,
)
from orderloom.llm.chunks import (
    ENCODING_BLOCK_BYTES,
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    pack_ids,
    to_python_strings,
    unpack_ids,
)
from orderloom.llm.joins import limit_arrow_batch_size, text

# Pre-tokenization pattern: English contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map byte b to U+0100 + b. These are all letters, which have no special meaning in SentencePiece.
_BYTE_TO_CHAR = "".join(chr(0x100 + byte) for byte in range(256))
_CODEPOINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Field numbers and enum values from the SentencePiece model protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE, _SCORE, _PIECE_TYPE, _UNKNOWN = 1, 2, 3, 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

MAX_MODEL_BYTES = 64 * 1024**2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_sentencepiece_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a serialized SentencePiece BPE model that uses the ranks as piece ids."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("Ranks must run from 0 without gaps or repeats.")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte needs a rank.")
    pieces = [
        {_PIECE: _bytes_to_chars(token), _SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE: "<unk>", _PIECE_TYPE: _UNKNOWN})
    normalizer_spec = {
        _NAME: "identity",
        _ADD_DUMMY_PREFIX: 0,
        _REMOVE_EXTRA_WHITESPACES: 0,
        _ESCAPE_WHITESPACES: 0,
    }
    settings = {_TRAINER_SPEC: {_MODEL_TYPE: _BPE}, _NORMALIZER_SPEC: normalizer_spec}
    model = b"".join(
        _encode_protobuf_message({_PIECES: piece}) for piece in pieces
    ) + _encode_protobuf_message(settings)
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError("The vocabulary is too large to send to every executor.")
    return model


def encode_documents(
    docs: DataFrame, model: bytes, round_trip: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and ``n_tokens`` for each row.

    ``model`` comes from ``build_sentencepiece_model``. With ``round_trip``, the same pass decodes
    the ids back to bytes in a ``decoded`` column. No special tokens are added. Null and empty texts
    produce no tokens, null document ids and duplicate rows are preserved, and other input columns
    are ignored. Does not trigger a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = _Codec(broadcast_model.value)
        encoder = ChunkEncoder(codec.encode)
        for batch in split_text_batches(batches, ENCODING_BLOCK_BYTES):
            ids = encoder(batch["text"])
            decoded = {"decoded": codec.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids binary" + (", decoded binary" if round_trip else "")
    texts_df = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), text())
    encoded_df = texts_df.mapInArrow(encode, schema)
    return encoded_df.withColumn(
        "n_tokens", (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    )


def decode_documents(encoded_df: DataFrame, model: bytes) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column. Null ``ids`` decode to empty bytes."""
    broadcast_model = encoded_df.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Codec(broadcast_model.value).decode, batches)

    return limit_arrow_batch_size(encoded_df).withColumn(
        "decoded", F.arrow_udf(decode, "binary")("ids")
    )


class _Codec:
    """SentencePiece encoder and decoder, loaded once per task."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._pieces = self._processor.id_to_piece(
            list(range(self._processor.unk_id()))
        )
        self._split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        splits = [self._split(value) for value in to_python_strings(texts)]
        pre_tokens = [
            _bytes_to_chars(match.encode()) for matches in splits for match in matches
        ]
        merged_ids = self._processor.encode(pre_tokens, num_threads=1)
        # An in-vocabulary pre-token maps directly to its id, even if no merge sequence produces it.
        ids, offsets = unpack_ids(
            pack_ids(list(map(self._whole.get, pre_tokens, merged_ids)))
        )
        return to_binary_array(
            ids, offsets[lengths_to_offsets(np.fromiter(map(len, splits), np.int64))]
        )

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        ids, offsets = unpack_ids(packed_ids)
        data, token_offsets = flatten_strings(self._tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets])

    @cached_property
    def _whole(self) -> dict[str, list[int]]:
        return {piece: [rank] for rank, piece in enumerate(self._pieces)}

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        tokens = [
            piece.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for piece in self._pieces
        ]
        return pa.array(tokens, pa.large_binary())


def _bytes_to_chars(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", _BYTE_TO_CHAR)[0]


def _encode_protobuf_message(
    fields: Mapping[int, int | float | str | Mapping],
) -> bytes:
    """Serialize a mapping of field numbers to values in protobuf wire format."""
    encoded = b""
    for field_number, value in fields.items():
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
