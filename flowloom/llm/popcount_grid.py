"""Hamming range join on 64-bit fingerprints using a segment-popcount embedding.

The bits are partitioned into segments, and each fingerprint maps to a point whose coordinates are the
segment popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two
points is a lower bound on the Hamming distance between their fingerprints.

Points within Manhattan distance r differ on at most r axes. Splitting the axes across r + 1 unit grids
therefore guarantees that two such points share a cell in at least one grid. Within a cell, candidate
pairs are filtered by Manhattan distance and then verified by exact Hamming distance.

Cells are never truncated. Oversized cells are subdivided using a new embedding, which by the same
argument preserves all matching pairs. This bounds cell size regardless of corpus size or density.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, explode, expr, lit, size

from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize

# Popcounts of wider segments concentrate around their mean and are not selective enough.
SEGMENT_BITS = 2
MAX_CELL_POINTS = 8192
PAIR_BATCH_SIZE = 2**16

# Above this, grids have so few axes that replicating a cell to every grid costs more than splitting it saves.
MAX_DISTANCE = 10


def segment_masks(level: int) -> np.ndarray:
    """Return each segment's bitmask, using a different bit permutation for each refinement level."""
    bits = np.uint64(1) << np.random.default_rng(level).permutation(64).astype(
        np.uint64
    )
    return bits.reshape(-1, SEGMENT_BITS).sum(axis=1)


def embed_fingerprints(fingerprints: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Encode each fingerprint's segment popcounts in unary and pack them into one 64-bit word.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    counts = np.bitwise_count(fingerprints[:, None] & masks)
    offsets = np.arange(0, 64, SEGMENT_BITS, dtype=np.uint64)
    return (((np.uint64(1) << counts) - np.uint64(1)) << offsets).sum(axis=1)


def _assign_cells(level: int, max_distance: int) -> Column:
    """Return the point's cell id in each grid at this level, nested within its parent cell."""
    counts = [
        f"bit_count(fingerprint & {mask}L)"
        for mask in segment_masks(level).view(np.int64)
    ]
    grids = max_distance + 1
    return array(
        *[
            expr(f"xxhash64(cell, {grid}, {', '.join(counts[grid::grids])})")
            for grid in range(grids)
        ]
    )


def build_spanning_edges(
    points: DataFrame, max_distance: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return materialized (high, low) edges with the same connected components as all pairs within ``max_distance``.

    Each cell emits a spanning forest of its distinct fingerprints instead of all pairs, so even a dense
    cell has fewer edges than points. No task holds more than ``max_cell_points`` points of a cell.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    pending = points.select("fingerprint", lit(0).cast("long").alias("cell"))
    forests = []
    for level in itertools.count():
        assigned = pending.select(
            "fingerprint", explode(_assign_cells(level, max_distance)).alias("cell")
        )
        oversized = LookupTable.of(
            assigned.groupBy("cell")
            .count()
            .filter(col("count") > max_cell_points)
            .select("cell")
        )
        within_limit = oversized.join_to(assigned, ["cell"], "left_anti")
        cells = (
            within_limit.repartition("cell")
            .groupBy("cell")
            .agg(collect_list("fingerprint").alias("points"))
        )
        build_edges = functools.partial(
            _build_cell_edges, masks=segment_masks(level), max_distance=max_distance
        )
        forests.append(
            cells.filter(size("points") > 1)
            .select("points")
            .mapInArrow(build_edges, "high long, low long")
        )
        if not oversized.size:
            return materialize(functools.reduce(DataFrame.union, forests).distinct())
        pending = materialize(oversized.join_to(assigned, ["cell"], "left_semi"))


def _build_cell_edges(
    batches: Iterator[pa.RecordBatch], masks: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for cell in batch["points"]:
            fingerprints = np.sort(cell.values.to_numpy())
            roots = fingerprints[
                _find_component_roots(fingerprints.view(np.uint64), masks, max_distance)
            ]
            edges.append(np.stack([fingerprints, roots])[:, fingerprints != roots])
        yield pa.record_batch(list(np.hstack(edges)), ["high", "low"])


def _find_component_roots(
    fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component within a cell."""
    points = embed_fingerprints(fingerprints, masks)
    roots = np.arange(len(fingerprints))
    batch_size = max(PAIR_BATCH_SIZE // len(fingerprints), 1)
    for start in range(0, len(fingerprints), batch_size):
        manhattan = np.bitwise_count(
            points[start : start + batch_size, None] ^ points[start:]
        )
        left, right = np.add(
            np.divmod(
                np.flatnonzero(manhattan <= max_distance), len(fingerprints) - start
            ),
            start,
        )
        verified = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_pairs(roots, left[verified], right[verified])
    return roots


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorized union-find: attach higher roots to lower ones, then compress paths."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
