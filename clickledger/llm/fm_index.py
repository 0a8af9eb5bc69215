"""An FM-index (Ferragina and Manzini, 2000) over one shard's symbols, with batched phrase search."""

from __future__ import annotations

import numpy as np

from clickledger.llm.arrays import lengths_to_offsets, ranges

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 16


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words))
        self.zeros = len(bits) - self.ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at ``positions``."""
        return self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each of ``positions``."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per bit of its symbols.

    Uses the wavelet matrix layout (Claude and Navarro, 2012): each level's nodes are contiguous, with all left
    children first, so traversal needs no pointers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet = np.arange(symbols.max() + 1)
        self.levels: list[tuple[int, RankBitVector]] = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            bits = symbols & 1 << shift != 0
            self.levels.append((1 << shift, RankBitVector(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        leaves = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.leaf_start = np.zeros_like(alphabet)
        self.leaf_start[symbols[leaves]] = leaves

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Every symbol must appear in the sequence."""
        for bit, level in self.levels:
            ones = level.rank(positions)
            positions = np.where(symbols & bit, level.zeros + ones, positions - ones)
        return positions - self.leaf_start[symbols]

    def access(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its :meth:`rank` at each of ``positions``."""
        symbols = np.zeros_like(positions)
        for bit, level in self.levels:
            is_set = level.get(positions)
            ones = level.rank(positions)
            symbols += bit * is_set
            positions = np.where(is_set, level.zeros + ones, positions - ones)
        return symbols, positions - self.leaf_start[symbols]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane).
    """
    size = len(symbols)
    order = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = suffixes = np.arange(size)
    keys = symbols.astype(np.int64) << 32 | np.roll(symbols, -1)
    depth = 2
    while len(rows):
        key_order = np.argsort(keys)
        keys = keys[key_order]
        suffixes = suffixes[key_order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        order[rows], rank[suffixes] = suffixes, np.maximum.accumulate(
            rows * is_group_start[:-1]
        )
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth = 2 * depth
    return order


class FMIndex:
    """The Burrows-Wheeler transform of positive symbols in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self.first_row = lengths_to_offsets(np.bincount(text))
        self.preceding = WaveletTree(text[suffixes - 1])
        is_sampled = suffixes & SAMPLE_RATE - 1 == 0
        self.sampled = RankBitVector(is_sampled)
        self.samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match of the phrases ``symbols[end - length : end]``.

        Backward search extends each phrase one symbol at a time and drops it once its suffix range is empty.
        """
        in_alphabet = np.append(np.diff(self.first_row) > 0, False)[
            symbols.clip(0, len(self.first_row) - 1)
        ]
        missing_cumsum = lengths_to_offsets((symbols <= 0) | ~in_alphabet)
        active = np.flatnonzero(
            (missing_cumsum[ends] == missing_cumsum[ends - lengths]) & (lengths > 0)
        )
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1, active] = self.first_row[-1]
        n_matched = 0
        while len(active):
            n_matched += 1
            symbol = symbols[ends[active] - n_matched]
            rows[:, active] = self.first_row[symbol] + self.preceding.rank(
                symbol, rows[:, active]
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (lengths[active] > n_matched)
            ]
        counts = rows[1] - rows[0]
        return np.repeat(np.arange(len(ends)), counts), self._locate(
            ranges(rows[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping until it reaches a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self.sampled.get(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self.preceding.access(rows[~is_sampled])
            rows = self.first_row[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
