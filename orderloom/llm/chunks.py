"""Chunk-level caching for byte-level tokenizers.

The standard byte-level BPE split pattern has no lookbehind, and always ends a pre-token where
whitespace follows a non-whitespace character or a comma or period follows a letter. Splitting a text
into *chunks* at these boundaries and concatenating their token ids is therefore equivalent to
encoding the full text. Most chunks are duplicates, so they cache well.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import to_binary_array, flatten_strings, slice_texts_by_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_BLOCK_BYTES = 2**22

_MAX_CACHE_BYTES = 2**25
_UNCACHED_BATCH_BYTES = 2**17
# Second-to-last UTF-8 byte of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_MARKERS = (0x80, 0x81, 0x9A, 0xC2)


class ChunkEncoder:
    """Caching encoder that passes each distinct chunk to ``encode_chunks`` once, unless evicted.

    Both map strings to *packed ids*: little-endian unsigned 32-bit integers stored as binary.
    """

    def __init__(self, encode_chunks: Callable[[pa.StringArray], pa.BinaryArray]):
        self._encode_chunks = encode_chunks
        self._chunks = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.BinaryArray:
        data, offsets = flatten_strings(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        ids, chunk_offsets = flatten_strings(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(ids, chunk_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(self, unique_chunks: pa.BinaryArray) -> pa.BinaryArray:
        while self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since frequent chunks tend to be seen first.
            half = len(self._ids) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        if len(misses := unique_chunks.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(misses))
            batches = (
                misses[span].view(pa.string())
                for span in slice_texts_by_bytes(misses, _UNCACHED_BATCH_BYTES)
            )
            self._ids = pa.concat_arrays(
                [self._ids, *map(self._encode_chunks, batches)]
            )
            self._chunks = pa.concat_arrays([self._chunks, misses])
        return self._ids.take(cache_indices)


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the union of ``offsets`` and the byte positions guaranteed to end a pre-token."""
    is_visible = data > 0x20
    for marker in _MULTIBYTE_SPACE_MARKERS:
        is_visible[1:] &= data[:-1] != marker
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_lowercase = data[:-1] - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_lowercase & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def merge_adjacent_chunks(
    chunks: pa.Array, max_group_size: int = 128
) -> pa.BinaryArray:
    """Concatenate adjacent chunks where splitting again would restore the same boundary."""
    data, offsets = flatten_strings(chunks)
    keep_mask = ~np.isin(offsets, _find_chunk_boundaries(data, offsets[:0]))
    keep_mask[::max_group_size] = True
    return to_binary_array(data, offsets[keep_mask])


def pack_ids(id_lists: list[list[int]]) -> pa.BinaryArray:
    """Pack each list of token ids into a binary value."""
    ids = pa.array(id_lists, pa.large_list(pa.uint32()))
    return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())


def unpack_ids(packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of token ids and row offsets."""
    data, offsets = flatten_strings(packed_ids)
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode(errors="replace") for value in values]
