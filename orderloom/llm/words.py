"""Word tokenization and hashing for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.arrays import (
    to_binary_array,
    flatten_strings,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer settings. Words are delimited by ``separators``, an ASCII regex character class."""

    separators: str
    fold_ascii_case: bool = False


WHITESPACE_TOKENIZER = WordTokenizer(r"[\x20\x09-\x0D]")
ALPHANUMERIC_TOKENIZER = WordTokenizer(
    r"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_ascii_case=True
)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]``
    and contains ``counts[t]`` words starting at index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, tokenizer: WordTokenizer):
        self.data, self.offsets = flatten_strings(
            pc.ascii_lower(texts) if tokenizer.fold_ascii_case else texts
        )
        separator = re.compile(tokenizer.separators)
        word_byte_table = bytes(not separator.match(chr(byte)) for byte in range(256))
        in_word = np.frombuffer(self.data.tobytes().translate(word_byte_table), bool)

        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets[:-1])
        self.counts = np.diff(self.firsts, append=len(self.starts))

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word: the sum of its hashed eight-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) >> 3
        positions = np.repeat(self.starts, chunk_counts) + 8 * concat_ranges(
            0, chunk_counts
        )
        remaining = (np.repeat(self.ends, chunk_counts) - positions).astype(np.uint64)
        chunks = self._eight_bytes_at(positions) << (64 - 8 * np.minimum(remaining, 8))
        prefix_sums = np.cumsum(mix64(chunks + remaining * np.uint64(ODD_MULTIPLIER)))
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a zero-padded little-endian integer."""
        excess_bits = (64 - 8 * np.minimum(self.ends - self.starts, 8)).astype(
            np.uint64
        )
        return (self._eight_bytes_at(self.starts) << excess_bits >> excess_bits).view(
            np.int64
        )

    def phrases(self, start_indices: np.ndarray, sizes: np.ndarray) -> pa.StringArray:
        """Return the given runs of consecutive words, each joined by single spaces."""
        words_and_gaps = to_binary_array(
            self.data, np.column_stack([self.starts, self.ends]).ravel()
        )
        selected_words = words_and_gaps.take(2 * concat_ranges(start_indices, sizes))
        word_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(sizes), selected_words
        )
        return pc.binary_join(word_lists, b" ").view(pa.string())

    def _eight_bytes_at(self, positions: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))[positions]


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Apply Unicode lower-casing and split the texts into alphanumeric words."""
    return Words(pc.utf8_lower(texts), ALPHANUMERIC_TOKENIZER)


class PhraseHasher:
    """Hashes any run of consecutive words in constant time, using polynomial prefix sums."""

    def __init__(self, word_hashes: np.ndarray):
        count = len(word_hashes)
        powers = np.cumprod(np.full(count, ODD_MULTIPLIER, np.uint64))
        self._inverses = np.cumprod(
            np.full(count, pow(ODD_MULTIPLIER, -1, 2**64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
        )

    def __call__(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        return mix64(
            (self._sums[start_indices + sizes] - self._sums[start_indices])
            * self._inverses[start_indices]
        )
