"""An FM-index over integer symbols (Ferragina and Manzini, FOCS 2000) with vectorized search.

Each task builds one index per shard of its partition. A built index stores only the Burrows-Wheeler
transform, as a wavelet tree, and a sampled suffix array.
"""

import numpy as np

from brickledger.llm.arrays import counts_to_offsets, run_starts

SUFFIX_SAMPLE_INTERVAL = 16


class BitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        prefix_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & prefix_mask
        )


class WaveletTree:
    """A wavelet tree in matrix layout: one bit vector per level, least significant bit first.

    Each level stably sorts the symbols by its bit. Mapping a position through all levels by rank
    therefore yields the count of smaller symbols plus the rank of its own symbol, which is the
    LF mapping used by the FM-index.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            is_one = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones = bits.rank(positions)
            positions = np.where(is_one, bits.zeros + ones, positions - ones)
        return positions


class FMIndex:
    """Counts and locates phrases in a sequence of positive integer symbols."""

    def __init__(
        self, symbols: np.ndarray, sample_interval: int = SUFFIX_SAMPLE_INTERVAL
    ):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_interval == 0
        self._size, self._greatest = len(text), text.max()
        self._transform = WaveletTree(text[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start:start + length]``.

        Returns each phrase's first suffix array row and its occurrence count.
        """
        rows = np.tile([[0], [self._size]], len(starts))
        active = np.arange(len(starts))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (rows[0, active] < rows[1, active])
            ]
            symbol = symbols[starts[active] + lengths[active] - 1 - n_matched]
            in_alphabet = (symbol > 0) & (symbol <= self._greatest)
            rows[:, active] = (
                self._transform.sorted_rank(rows[:, active], symbol) * in_alphabet
            )
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by LF-mapping back to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._is_sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. ``text`` must end with a unique 0 sentinel."""
    size = len(text)
    bits = max(int(text.max()).bit_length(), 1)
    prefix_len = 63 // bits
    padded = np.pad(text, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_len):
        keys = keys << bits | padded[shift : shift + size]
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied[key_order]]
        is_run_start = run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        keys = rank[order[tied]] * size + rank[order[tied] + prefix_len]
        prefix_len *= 2
    return order
