"""An FM-index over a sequence of integer symbols, built and searched with vectorized NumPy operations.

Based on Ferragina and Manzini, "Opportunistic Data Structures with Applications" (FOCS 2000).
"""

from __future__ import annotations

import numpy as np

SUFFIX_SAMPLE_INTERVAL = 16
PHRASE_BATCH_SIZE = 2**16


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    bits = int(symbols.max() + 1).bit_length()
    prefix_length = min(63 // bits, size)
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys[: size - offset] += symbols[offset:] + 1

    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys.take(sort_order)
        suffixes = suffixes.take(sort_order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate((slots + 1) * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = ranks.take(suffixes) * (size + 1) + ranks.take(suffixes + prefix_length)
        prefix_length *= 2
    return suffix_array


class BitVector:
    """A packed bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self.words.view(np.uint8)[: len(packed)] = packed
        self.ones_before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]
        )
        self.zeros = len(bits) - self.ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self.words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_bits_mask
        )

    def descend(self, positions: np.ndarray, branch_bits: np.ndarray) -> np.ndarray:
        """Map each position into its 0 or 1 branch after a stable partition that puts zeros before ones."""
        ranks = self.rank(positions)
        return np.where(branch_bits, self.zeros + ranks, positions - ranks)


class WaveletTree:
    """A wavelet tree that answers rank queries in one step per symbol bit, using one bit vector per level."""

    def __init__(self, symbols: np.ndarray):
        self.leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self.levels = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            is_set = (symbols & (1 << shift)) != 0
            self.levels.append((1 << shift, BitVector(is_set)))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        starts = np.flatnonzero(np.diff(symbols, prepend=-1) != 0)
        self.leaf_starts[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. The symbols must exist in the sequence."""
        for bit, level in self.levels:
            positions = level.descend(positions, symbols & bit)
        return positions - self.leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and the number of its earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level in self.levels:
            is_set = level.get(positions)
            symbols += bit * is_set
            positions = level.descend(positions, is_set)
        return symbols, positions - self.leaf_starts[symbols]


class FmIndex:
    """An FM-index storing the Burrows-Wheeler transform in a wavelet tree, plus a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        # Shift symbols up by one to reserve 0 as the unique, smallest end-of-sequence sentinel.
        symbols = np.append(symbols + 1, 0).astype(np.int32)
        suffix_array = build_suffix_array(symbols)
        self.size = len(symbols)
        self.counts = np.bincount(symbols)
        self.first_rows = np.cumsum(self.counts) - self.counts
        self.preceding = WaveletTree(symbols.take(suffix_array - 1))
        is_sampled = suffix_array % SUFFIX_SAMPLE_INTERVAL == 0
        self.sampled_rows = BitVector(is_sampled)
        self.samples = suffix_array.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Run a backward search for each phrase ``symbols[start : start + length]``.

        Returns three rows: the start offset of each matched phrase, and the start and exclusive end
        of its suffix array interval. Symbols missing from the index, such as -1, never match.
        """
        matches = [np.empty((3, 0), np.int64)]
        for batch_start in range(0, len(starts), PHRASE_BATCH_SIZE):
            candidates = starts[batch_start : batch_start + PHRASE_BATCH_SIZE]
            bounds = np.repeat([[0], [self.size]], len(candidates), axis=1)
            for offset in reversed(range(length)):
                query_symbols = symbols[candidates + offset] + 1
                in_range = (query_symbols > 0) & (query_symbols < len(self.counts))
                query_symbols = query_symbols * in_range
                bounds = self.first_rows[query_symbols] + self.preceding.rank(
                    query_symbols, bounds
                )
                has_match = (
                    in_range
                    & (self.counts[query_symbols] > 0)
                    & (bounds[0] < bounds[1])
                )
                candidates = candidates[has_match]
                bounds = bounds[:, has_match]
            matches.append(np.vstack([candidates, bounds]))
        return np.hstack(matches)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SUFFIX_SAMPLE_INTERVAL):
            is_sampled = self.sampled_rows.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled_rows.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            if not len(pending):
                break
            symbols, ranks = self.preceding.symbol_and_rank(rows[~is_sampled])
            rows = self.first_rows[symbols] + ranks
        return positions
