"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", NeurIPS 2015).

Each vector is pseudo-randomly rotated by three rounds of random sign flips and a fast Hadamard
transform, then assigned to the nearest signed axis. A bucket ID concatenates several such hashes.
The last hash uses only a subset of the axes, so the number of buckets can be any power of two.
"""

from __future__ import annotations

import numpy as np

ROTATION_ROUNDS = 3

# With fewer dimensions, there are too few sign patterns to approximate a random rotation.
MIN_WIDTH = 32
MAX_SCORES_PER_BATCH = 2**20


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, num_vectors = matrix.shape
    for level in range(width.bit_length() - 1):
        halves = matrix.reshape(width >> (level + 1), 2, num_vectors << level)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(width, num_vectors) / width**0.5


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of each row's ``k`` largest scores, in descending order."""
    indices = (
        scores.argmax(axis=1)[:, None]
        if k == 1
        else np.argsort(-scores, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(scores, indices, axis=1)


class CrossPolytopeHash:
    """LSH with ``tables`` independent hash tables of ``2**bits`` buckets each. Bucket IDs are unique across tables."""

    def __init__(self, dimensions: int, tables: int, bits: int, seed: int = 0):
        self.width = max(1 << (dimensions - 1).bit_length(), MIN_WIDTH)
        self.tables, self.buckets = tables, 2**bits
        num_full_polytopes, remaining_bits = divmod(bits, self.width.bit_length())
        self.axes = [self.width] * num_full_polytopes + [2**remaining_bits // 2] * (
            remaining_bits > 0
        )
        shape = (tables, len(self.axes), ROTATION_ROUNDS, self.width, 1)
        self.signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, for each unit vector and table.

        The vector's own bucket comes first.
        """
        num_probes = min(num_probes, self.buckets)
        buckets = np.empty((len(unit_vectors), self.tables, num_probes), np.int64)
        batch_size = max(MAX_SCORES_PER_BATCH // (2 * self.width * num_probes), 1)
        for start in range(0, len(unit_vectors), batch_size):
            batch = unit_vectors[start : start + batch_size]
            column_vectors = np.zeros((self.width, len(batch)), np.float32)
            column_vectors[: unit_vectors.shape[1]] = batch.T
            for table_index in range(self.tables):
                buckets[start : start + batch_size, table_index] = self._probe_table(
                    column_vectors, table_index, num_probes
                )
        return buckets

    def _probe_table(
        self, column_vectors: np.ndarray, table_index: int, num_probes: int
    ) -> np.ndarray:
        """Rank buckets by their summed axis projections, keeping the top ``num_probes`` after each polytope."""
        num_vectors = column_vectors.shape[1]
        buckets = np.full((num_vectors, 1), table_index)
        scores = np.zeros((num_vectors, 1))
        for num_axes, rotation_signs in zip(self.axes, self.signs[table_index]):
            rotated = column_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            vertices, projections = _top_k(
                np.vstack([rotated[:num_axes], -rotated[:num_axes]]).T, num_probes
            )
            top_indices, scores = _top_k(
                (scores[:, :, None] + projections[:, None, :]).reshape(num_vectors, -1),
                num_probes,
            )
            candidate_buckets = (
                buckets[:, :, None] * 2 * num_axes + vertices[:, None, :]
            ).reshape(num_vectors, -1)
            buckets = np.take_along_axis(candidate_buckets, top_indices, axis=1)
        return buckets
