"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each vector is randomly rotated and hashed to its nearest signed axis. The rotation is three rounds
of random sign flips and a fast Hadamard transform, which takes O(d log d) time and O(d) bits,
compared with O(d^2) time and space for a random matrix.
"""

import math
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    length, count = columns.shape
    for level in range(length.bit_length() - 1):
        upper, lower = columns.reshape(
            length >> level + 1, 2, count << level
        ).transpose(1, 0, 2)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(length, count) / math.sqrt(length)


@dataclass(frozen=True)
class CrossPolytopeTables:
    """LSH tables whose buckets combine one vertex from each of ``polytopes`` rotated polytopes.

    Bucket ids are unique across tables. The last polytope has only ``last_axes`` axes, so the
    bucket count can closely track the row count.
    """

    dimensions: int
    tables: int
    polytopes: int
    last_axes: int
    seed: int

    @classmethod
    def with_buckets(cls, dimensions: int, tables: int, buckets: float, seed: int):
        """Create tables with roughly ``buckets`` buckets each, using at least one full polytope."""
        axis_bits = max(dimensions - 1, 1).bit_length()
        hash_bits = max(round(math.log2(max(buckets, 1))), axis_bits + 1)
        full_polytopes, last_bits = divmod(hash_bits - 1, axis_bits + 1)
        return cls(1 << axis_bits, tables, full_polytopes + 1, 1 << last_bits, seed)

    @property
    def buckets_per_table(self) -> int:
        return (2 * self.dimensions) ** (self.polytopes - 1) * 2 * self.last_axes

    def nearest_buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, the vector's own bucket first.

        A bucket's score is the sum of the vector's projections onto its vertices.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        columns = np.zeros((self.dimensions, len(vectors)))
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._probe(columns, table, num_probes) for table in range(self.tables)], 1
        )

    def _probe(self, columns: np.ndarray, table: int, num_probes: int) -> np.ndarray:
        num_vectors = columns.shape[1]
        scores = np.zeros((num_vectors, 1))
        buckets = np.full((num_vectors, 1), table)
        for polytope in range(self.polytopes):
            num_axes = (
                self.last_axes if polytope == self.polytopes - 1 else self.dimensions
            )
            rotated = self._rotate(columns, table, polytope)[:num_axes].T
            # Beam search is exact here: each top bucket extends a top bucket of the prior polytopes.
            projections = np.hstack([rotated, -rotated])
            candidate_scores = (scores[:, :, None] + projections[:, None]).reshape(
                num_vectors, -1
            )
            top_indices = _greatest(candidate_scores, num_probes)
            beam_idx, vertex = np.divmod(top_indices, 2 * num_axes)
            scores = np.take_along_axis(candidate_scores, top_indices, 1)
            buckets = np.take_along_axis(buckets, beam_idx, 1) * 2 * num_axes + vertex
        return buckets

    def _rotate(self, columns: np.ndarray, table: int, polytope: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, self.dimensions, 1)):
            columns = hadamard(columns * signs)
        return columns


def _greatest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` values in each row, breaking ties by lowest index."""
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    return np.argsort(-values, kind="stable")[:, :k]
