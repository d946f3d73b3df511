"""Re-Pair grammar compression (Larsson and Moffat, 1999) of the token ids of one shard."""

from dataclasses import dataclass

import numpy as np

from orderloom.llm.arrays import lengths_to_offsets, find_runs

MIN_PAIR_COUNT = 3


@dataclass(frozen=True)
class Grammar:
    """A grammar where symbols below ``alphabet`` are token ids and ``alphabet + r`` is rule ``r``.

    Rule ``r`` is the pair ``lefts[r], rights[r]`` and expands to ``lengths[r]`` token ids.
    """

    alphabet: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray

    def expand(
        self, symbols: np.ndarray, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode token ids ``[start:stop]`` from ``symbols``, expanding only the rules needed."""
        symbol_lengths = np.concatenate(
            [np.ones(self.alphabet, np.int64), self.lengths]
        )
        offsets = lengths_to_offsets(symbol_lengths[symbols])
        is_partial = start > 0 or stop is not None and stop < offsets[-1]
        token_ids = np.empty((offsets[-1] if stop is None else stop) - start, np.uint32)
        offsets = offsets[:-1] - start
        while len(symbols):
            if is_partial:
                in_range = (offsets < len(token_ids)) & (
                    offsets + symbol_lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                offsets = offsets[in_range]
            is_rule = symbols >= self.alphabet
            terminal_indices = np.flatnonzero(~is_rule)
            rule_indices = np.flatnonzero(is_rule)
            token_ids[offsets[terminal_indices]] = symbols[terminal_indices]
            rule_ids = symbols[rule_indices] - self.alphabet
            offsets = offsets[rule_indices]
            lefts = self.lefts[rule_ids]
            symbols = np.concatenate([lefts, self.rights[rule_ids]])
            offsets = np.concatenate([offsets, offsets + symbol_lengths[lefts]])
        return token_ids


def compress(
    token_ids: np.ndarray, min_count: int = MIN_PAIR_COUNT
) -> tuple[Grammar, np.ndarray]:
    """Compress ``token_ids`` into a grammar and a symbol sequence.

    Each iteration assigns a new symbol to every pair that can be replaced at least ``min_count``
    times. Where frequent pairs overlap, the more frequent one takes priority. Compression stops
    when an iteration adds no rules.
    """
    symbols = token_ids.astype(np.int64)
    alphabet_size = int(token_ids.max(initial=0)) + 1
    symbol_lengths = np.ones(alphabet_size, np.int64)
    lefts = symbols[:0]
    rights = symbols[:0]
    positions = np.arange(len(symbols) - 1)
    while len(positions):
        positions, pair_ids, counts = _find_frequent_pairs(
            symbols, positions, len(symbol_lengths), min_count
        )
        selected = _select_non_overlapping_pairs(positions, pair_ids, counts)
        is_rule = np.bincount(pair_ids[selected], minlength=len(counts)) >= min_count
        selected = selected[is_rule[pair_ids[selected]]]
        if not len(selected):
            break

        merge_positions = positions[selected]
        rule_ids = (np.cumsum(is_rule) - 1)[pair_ids[selected]]
        rule_positions = np.empty(is_rule.sum(), np.int64)
        rule_positions[rule_ids] = merge_positions
        left = symbols[rule_positions]
        right = symbols[rule_positions + 1]
        symbols[merge_positions] = len(symbol_lengths) + rule_ids
        lefts = np.append(lefts, left)
        rights = np.append(rights, right)
        symbol_lengths = np.append(
            symbol_lengths, symbol_lengths[left] + symbol_lengths[right]
        )

        # A rare pair cannot become frequent, so recount only frequent pairs and new pairs.
        recount_mask = np.zeros(len(symbols), bool)
        keep_mask = np.ones(len(symbols), bool)
        recount_mask[positions] = recount_mask[merge_positions - 1] = True
        keep_mask[merge_positions + 1] = False
        symbols = symbols[keep_mask]
        positions = np.flatnonzero(recount_mask[keep_mask][:-1])
    return (
        Grammar(alphabet_size, lefts, rights, symbol_lengths[alphabet_size:]),
        symbols,
    )


def _find_frequent_pairs(
    symbols: np.ndarray, positions: np.ndarray, symbol_count: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions of frequent pairs, their pair ids, and the count per pair id."""
    pairs = symbols[positions] * symbol_count + symbols[positions + 1]
    index_bits = len(pairs).bit_length()
    if symbol_count**2 << index_bits < 2**63:
        # Sorting values with their index packed in is several times faster than argsort.
        packed = np.sort(pairs << index_bits | np.arange(len(pairs)))
        order = packed & (2**index_bits - 1)
        sorted_pairs = packed >> index_bits
    else:
        sorted_pairs = pairs[order := np.argsort(pairs)]
    _, counts = find_runs(sorted_pairs)
    is_frequent = counts >= min_count
    pair_ids = np.empty(len(pairs), np.int32)
    pair_ids[order] = np.repeat(
        np.cumsum(is_frequent, dtype=np.int32) * is_frequent - 1, counts
    )
    selected = np.flatnonzero(pair_ids >= 0)
    return positions[selected], pair_ids[selected].astype(np.int64), counts[is_frequent]


def _select_non_overlapping_pairs(
    positions: np.ndarray, pair_ids: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that no overlapping neighbour outranks.

    In a run of identical pairs, only every other pair is eligible.
    """
    tie_breakers = np.arange(len(counts)) * 0x9E3779B1 % 2**32
    priority_diff = np.diff((counts << 32 | tie_breakers)[pair_ids])
    overlaps = np.diff(positions) == 1
    excluded = np.zeros(len(positions), bool)
    excluded[:-1] = overlaps & (priority_diff > 0)
    excluded[1:] |= overlaps & (priority_diff < 0)
    repeats = np.flatnonzero(overlaps & (priority_diff == 0)) + 1
    starts, lengths = find_runs(repeats - np.arange(len(repeats)))
    excluded[
        repeats[(np.arange(len(repeats)) - np.repeat(starts, lengths)) % 2 == 0]
    ] = True
    return np.flatnonzero(~excluded)
