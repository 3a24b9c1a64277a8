"""Per-sensor anomaly model, based on Bhatia et al., "MemStream" (WWW 2022).

An encoder maps a flow's standardized features to a 32-dimensional vector. The flow's score is its
distance to its nearest neighbors in a memory of encoded normal traffic.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flowloom.functions.flows import FEATURE_COUNT

ENCODING_WIDTH = 32

# Weights of the three nearest neighbors in memory, closest first.
NEIGHBOR_WEIGHTS = (1.0, 0.5, 0.25)
NUM_NEIGHBORS = len(NEIGHBOR_WEIGHTS)
MIN_SCORE = 1e-9

# Flows per block of the distance computation, sized so that a block's distances fit in the CPU cache.
BLOCK_ROWS = 1024

# SQL expression that flattens a stored model's parameters into the array that ``Model.unpack`` reads.
PACKED_MODEL = "concat(means, stds, bias, flatten(weights), flatten(memory_rows))"


def standardize(
    features: np.ndarray, means: np.ndarray, stds: np.ndarray
) -> np.ndarray:
    """Convert features to z-scores, using 0 for zero-variance features."""
    return np.divide(
        features - means, stds, out=np.zeros_like(features), where=stds != 0
    )


def score_nearest_distances(distances: np.ndarray) -> np.ndarray:
    """Compute the weighted score from nearest-neighbor distances sorted ascending along the first axis."""
    score = sum(map(operator.mul, NEIGHBOR_WEIGHTS, distances)) / sum(NEIGHBOR_WEIGHTS)
    return score * (score >= MIN_SCORE)


class Model(NamedTuple):
    """A model's parameters; ``memory`` has one row per entry, oldest first."""

    means: np.ndarray
    stds: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    memory: np.ndarray

    @classmethod
    def unpack(cls, packed: np.ndarray) -> Model:
        sizes = [
            FEATURE_COUNT,
            FEATURE_COUNT,
            ENCODING_WIDTH,
            ENCODING_WIDTH * FEATURE_COUNT,
        ]
        means, stds, bias, weights, memory = np.split(
            np.asarray(packed, dtype=np.float64), np.cumsum(sizes)
        )
        return cls(
            means,
            stds,
            bias,
            weights.reshape(-1, FEATURE_COUNT),
            memory.reshape(-1, ENCODING_WIDTH),
        )

    def encode(self, features: np.ndarray) -> np.ndarray:
        """Encode each row of ``features``.

        Terms are summed in a fixed order because the rounding of a matrix product depends on
        a row's position in its batch. This guarantees identical scores for identical flows.
        """
        pre_activations = np.repeat(self.bias[:, None], len(features), axis=1)
        for weights, values in zip(
            self.weights.T, standardize(features, self.means, self.stds).T.copy()
        ):
            pre_activations += weights[:, None] * values
        return np.tanh(pre_activations).T

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each row's weighted L1 distance to its nearest memory entries."""
        blocks = (
            features[start : start + BLOCK_ROWS]
            for start in range(0, len(features), BLOCK_ROWS)
        )
        return np.concatenate([self._score_block(block) for block in blocks])

    def _score_block(self, features: np.ndarray) -> np.ndarray:
        if len(features) == 1:
            # Duplicate the row: NumPy sums a single column in a different order, which would change the last bit.
            return self._score_block(features[[0, 0]])[:1]
        encoded = self.encode(features).T
        diffs = np.empty_like(encoded)
        distances = np.empty((len(self.memory), len(features)))
        for entry, entry_distances in zip(self.memory, distances):
            np.abs(np.subtract(encoded, entry[:, None], out=diffs), out=diffs).sum(
                axis=0, out=entry_distances
            )
        return score_nearest_distances(
            np.sort(distances.T.copy(), axis=1).T[:NUM_NEIGHBORS]
        )


class AdaptiveMemory:
    """A per-host copy of the model's memory in which the host's encodings replace the oldest entries."""

    def __init__(self, model: Model, own_entries: bytes):
        host_entries = np.frombuffer(own_entries).reshape(-1, ENCODING_WIDTH)[
            -len(model.memory) :
        ]
        # Ring buffer: the n-th inserted encoding overwrites slot n modulo the buffer size.
        self._ring = np.concatenate([host_entries, model.memory[len(host_entries) :]])
        self._taken = len(host_entries)
        self._gaps = np.empty_like(self._ring)
        self._ones = np.ones(ENCODING_WIDTH)

    def score(self, encoding: np.ndarray, absorb_below: float) -> float:
        """Score the next flow, replacing the oldest entry with its encoding if it scores below ``absorb_below``."""
        distances = np.abs(
            np.subtract(self._ring, encoding, self._gaps), self._gaps
        ).dot(self._ones)
        distances.sort()
        score = score_nearest_distances(distances[:NUM_NEIGHBORS].tolist())
        if score < absorb_below:
            self._ring[self._taken % len(self._ring)] = encoding
            self._taken += 1
        return score

    def own_entries(self) -> bytes:
        """Serialize the entries inserted for this host, oldest first."""
        return self._ring[
            np.arange(max(self._taken - len(self._ring), 0), self._taken)
            % len(self._ring)
        ].tobytes()


def split_by_sensor(
    sids: pa.Array, features: pa.Array
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield (sensor ID, row indices, feature matrix) for each sensor in an Arrow batch."""
    matrix = (
        features.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURE_COUNT)
    )
    encoded_sids = sids.dictionary_encode()
    codes = encoded_sids.indices.to_numpy()
    groups = np.split(
        np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
    )
    for sid, row_indices in zip(encoded_sids.dictionary.to_pylist(), groups):
        yield sid, row_indices, matrix[row_indices]
