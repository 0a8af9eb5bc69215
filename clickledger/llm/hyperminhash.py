"""Shingle sets and HyperMinHash sketches (Yu and Weber, 2020) for the texts within a single task.

The top bits of a shingle's hash select a bucket. The bucket's 16-bit register stores its minimum hash in
floating-point form: the leading zero count followed by mantissa bits. Densification (Shrivastava, 2017) fills
each empty bucket with the register of a non-empty donor bucket and flags the copy. This lets short texts use
the same LSH banding as long ones, while similarity estimates use only the observed registers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

from clickledger.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_starts,
    segment_unique,
)
from clickledger.llm.texts import NOT_WHITE_SPACE, Texts, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

_MAX_LEVEL = 31
_DENSIFIED_FLAG = np.uint16(1 << 15)
# The priority at [donor, target] packs the donor's rank in the target's fixed random order, then the donor's index.
_DONOR_RANKS = np.argsort(
    mix64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0
)
_DONOR_PRIORITY = (_DONOR_RANKS * BUCKETS + np.arange(BUCKETS)[:, None]).astype(
    np.uint16
)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles, and their offsets.

    Words are split on whitespace, with A-Z lower-cased. A text with some words but fewer than ``width`` yields
    one shingle.
    """
    words = split_words(texts, NOT_WHITE_SPACE)
    n_words = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[ranges(offsets[:-1], n_words)] = words.hashes()
    rolling_hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    return segment_unique(
        mix64(rolling_hashes[ranges(offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a 128-bit digest of each shingle set."""
    sets = np.split(shingles, offsets[1:-1])
    return pa.array(
        [hashlib.sha256(members).digest()[:16] for members in sets], pa.binary()
    )


def sketch(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per sorted shingle set. An empty set yields all zeros."""
    min_idx = run_starts(shingles >> 64 - BUCKET_BITS, offsets)
    hashes = shingles[min_idx]
    row_offsets = np.searchsorted(min_idx, offsets)
    buckets = (hashes >> 64 - BUCKET_BITS).astype(np.intp)
    fraction, exponent = np.frexp(((hashes << BUCKET_BITS >> 11) | 1) / 2.0**53)
    level = np.minimum(1 - exponent, _MAX_LEVEL)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    registers[segment_ids(row_offsets), buckets] = level << MANTISSA_BITS | mantissa

    donors = np.zeros_like(registers)
    for row in np.flatnonzero(np.diff(row_offsets) % BUCKETS).tolist():
        _DONOR_PRIORITY[buckets[row_offsets[row] : row_offsets[row + 1]]].min(
            axis=0, out=donors[row]
        )
    donor_registers = np.take_along_axis(registers, donors % BUCKETS, axis=1)
    return np.where(
        (registers > 0) | (donor_registers == 0),
        registers,
        donor_registers | _DENSIFIED_FLAG,
    )


def mask_densified_registers(registers: np.ndarray) -> np.ndarray:
    """Return the sketches with every densified register set to 0."""
    return np.where(registers < _DENSIFIED_FLAG, registers, 0)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity of a non-empty set to each other set, and the number of buckets used.

    Registers must come from :func:`mask_densified_registers`. Different shingles can collide in the few stored
    bits, so the expected number of collisions among the differing buckets is subtracted from the match count.
    """
    n_used = np.count_nonzero(other_registers | registers, axis=1)
    n_matches = np.count_nonzero(
        other_registers == np.where(registers > 0, registers, _DENSIFIED_FLAG), axis=1
    )
    collisions = expected_collisions(size, other_sizes)
    return np.maximum(n_matches - collisions, 0) / (n_used - collisions), n_used


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponential, with the set's shingles per bucket as its rate. Two minima
    collide if they fall into the same quantisation cell, and cells are equally wide within a leading-zero level.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    level_start = 0.5 ** np.arange(1, _MAX_LEVEL + 1)
    joint_survival = np.exp(-np.outer(rate + other_rates, level_start))
    same_cell = (
        (joint_survival - joint_survival**2) @ level_start / (1 << MANTISSA_BITS)
    )
    return BUCKETS * rate * other_rates / (rate + other_rates) * same_cell
