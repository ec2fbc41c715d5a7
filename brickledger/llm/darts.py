"""Vectorized DartMinHash signatures for weighted sets (Christiani, "DartMinHash", 2020).

Each element has a weight-time plane, in which a hash-seeded Poisson process generates points
("darts") at rate one. A dart hits a set if it lies below the element's weight in that set. Each dart
is assigned to one signature coordinate, which keeps the earliest hit, so two sets agree in a
coordinate with probability equal to their weighted Jaccard similarity. The plane is divided into
unit regions, and only those below the weights and up to the last required time are visited. A
signature of length k therefore costs O(W + k log k) for a set of total weight W, compared with
O(W * k) for k independent hashes.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brickledger.llm.arrays import (
    derive_hashes,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    run_starts,
    hash_integers,
)
from brickledger.llm.words import hash_strings, split_words

# Inverse CDF of Poisson(1), indexed by the top 16 bits of a region's hash.
_POISSON_COUNT_TABLE = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# A dart's time is a fixed-point number whose random fractional part also identifies the dart.
_FRACTION_BITS = 44
NO_DART = np.iinfo(np.uint64).max

# Limits the number of darts in memory, regardless of any one set's total weight.
_STRIP_BATCH_SIZE = 1 << 13


class WeightedSets(NamedTuple):
    """Sparse vectors in CSR layout: hashed ``elements``, positive ``weights`` and row ``offsets``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def shingle_counts(texts: pa.Array, width: int) -> WeightedSets:
    """Count the shingles of ``width`` lowercased words in each text, sorted by hash.

    Words are split on ASCII whitespace. A text with at least one word but fewer than ``width``
    yields a single shingle.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = counts_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = hash_strings(
        pc.utf8_lower(words.vocabulary)
    )[words.codes]
    window_hashes = padded[:-width]
    for shift in range(1, width):
        window_hashes = hash_integers(window_hashes) + padded[shift : shift - width]
    counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    unique_idx = np.flatnonzero(
        run_starts(shingles) | run_starts(group_indices(counts))
    )
    frequencies = np.diff(unique_idx, append=len(shingles))
    return WeightedSets(
        shingles[unique_idx], frequencies, np.searchsorted(unique_idx, offsets)
    )


def unit_strips(sets: WeightedSets) -> WeightedSets:
    """Expand each element into one hashed strip per unit of weight; the last may be partial.

    For integer weights, the strips' Jaccard similarity equals the sets' weighted Jaccard similarity.
    """
    counts = np.ceil(sets.weights).astype(np.int64)
    element_idx = group_indices(counts)
    level = concat_ranges(0, counts)
    strip_weights = np.minimum(sets.weights[element_idx] - level, 1)
    return WeightedSets(
        derive_hashes(sets.elements[element_idx], level),
        strip_weights,
        counts_to_offsets(counts)[sets.offsets],
    )


def signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of ``size`` minimum dart times per set; all ``NO_DART`` for empty sets."""
    strips = unit_strips(sets)
    strip_counts = np.diff(strips.offsets)
    strip_to_set = group_indices(strip_counts)
    # Time horizon that usually yields enough darts to fill each set's signature.
    horizon = np.ceil(size * (math.log(size) + 1) / np.maximum(strip_counts, 1)).astype(
        np.int64
    )
    min_times = np.full((len(strip_counts), size), NO_DART)
    elapsed = np.zeros_like(horizon)
    is_incomplete = strip_counts > 0
    while is_incomplete.any():
        pending_strips = np.flatnonzero(is_incomplete[strip_to_set])
        for batch in np.array_split(
            pending_strips, len(pending_strips) // _STRIP_BATCH_SIZE + 1
        ):
            period_counts = horizon[strip_to_set[batch]]
            periods = concat_ranges(elapsed[strip_to_set[batch]], period_counts)
            strip_idx, coordinates, times = _generate_darts(
                strips, np.repeat(batch, period_counts), periods, size
            )
            np.minimum.at(
                min_times.ravel(), strip_to_set[strip_idx] * size + coordinates, times
            )
        elapsed += horizon
        is_incomplete &= (min_times == NO_DART).any(axis=1)
    return min_times


def band_keys(signature_matrix: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each signature. Different bands share no keys."""
    hashes = derive_hashes(signature_matrix, np.arange(signature_matrix.shape[1]))
    return (
        hashes.reshape(len(signature_matrix), num_bands, -1).sum(axis=2).view(np.int64)
    )


def _generate_darts(
    strips: WeightedSets, strip_idx: np.ndarray, periods: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the strip index, coordinate and time (``NO_DART`` on a miss) of each region's darts."""
    region_hashes = derive_hashes(strips.elements[strip_idx], periods)
    dart_counts = _POISSON_COUNT_TABLE[region_hashes >> 48]
    region_idx = group_indices(dart_counts)
    darts = derive_hashes(region_hashes[region_idx], concat_ranges(0, dart_counts))
    strip_idx = strip_idx[region_idx]
    times = periods[region_idx].view(np.uint64) << _FRACTION_BITS | darts >> (
        64 - _FRACTION_BITS
    )
    random_bits = hash_integers(darts)
    heights = (random_bits & 0xFFFFFFFF) / 2**32
    coordinates = (random_bits >> 32) * size >> 32
    times[heights >= strips.weights[strip_idx]] = NO_DART
    return strip_idx, coordinates.view(np.int64), times
