"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a bijective 64-bit hash of each integer."""
    mixed = values.astype(np.uint64, copy=False) + _GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def derive_hashes(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the value at the given index of each seed's pseudorandom stream."""
    return hash_integers(seeds + indices.astype(np.uint64) * _GAMMA)


def counts_to_offsets(counts) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each value, given the group sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group along the first axis. Empty groups sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to the Arrow list array that Spark expects for an array column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
