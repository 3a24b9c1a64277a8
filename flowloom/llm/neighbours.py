"""Approximate nearest neighbours by cosine similarity, using multiprobe cross-polytope LSH and exact reranking.

Vectors and queries are matched by hash bucket, so neither side is broadcast and both may be of any size.
The number of buckets grows with the index. Buckets with the same leading axes tend to be probed together,
so they form a *bucket group* (the ``shelf`` column). A query is shuffled to each group once, with a bitmask
of the buckets it probes, and only its top pairs are emitted. Skewed groups are split into tiles, never truncated.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_or,
    broadcast,
    ceil,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    rank,
    row_number,
    sequence,
    xxhash64,
)

from flowloom.llm.cross_polytope import CrossPolytopeHash
from flowloom.llm.texts import map_batches
from flowloom.operators.scaling import LookupTable, top_k_per_group
from flowloom.sources.tables import materialize, materialize_with_metric

BUCKET_VECTORS = 256
MIN_BITS = 4
MIN_BUCKET_GROUPS_PER_TABLE = 4
MASK_BITS = 64

# Limits on what a task holds in memory. High-dimensional vectors use smaller tiles to fit TILE_COMPONENTS.
TILE_VECTORS = 2**15
TILE_QUERIES = 1024
TILE_COMPONENTS = 2**23
VECTORS_AT_ONCE = 2048
QUERIES_AT_ONCE = 256
PAIRS_AT_ONCE = 4096

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_EMPTY_PAIRS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
).empty_table()


def _filter_valid_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return the (vec_id, vector) rows with a non-null id and a finite, non-zero vector."""
    selected = rows.select(
        col(vec_id).cast("long").alias("vec_id"), col(vector).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return selected.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _to_matrix_with_norms(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded float64 matrix and its row norms, scaled exactly by powers of two to avoid overflow."""
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _find_exact_neighbours(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's exact ``k`` nearest candidates, excluding its own id."""
    dimensions = max(
        pc.max(pc.list_value_length(side["vector"])).as_py() or 1
        for side in (queries, candidates)
    )
    (query_vecs, query_norms), (cand_vecs, cand_norms) = (
        _to_matrix_with_norms(side["vector"], dimensions)
        for side in (queries, candidates)
    )
    query_ids = queries["vec_id"].to_numpy()
    cand_ids = candidates["vec_id"].to_numpy()
    approx_scores = (query_vecs / query_norms[:, None]) @ (
        cand_vecs / cand_norms[:, None]
    ).T
    approx_scores[query_ids[:, None] == cand_ids] = -np.inf
    cutoffs = (
        np.partition(approx_scores, -k, axis=1)[:, [-k]]
        if len(candidates) > k
        else -np.inf
    )
    rows, columns = np.nonzero(approx_scores > cutoffs - 1e-9)

    # Matrix product rounding depends on position. Rescore the shortlist pairwise so identical vectors tie exactly.
    scores = np.empty(len(rows))
    for start in range(0, len(rows), PAIRS_AT_ONCE):
        batch = slice(start, start + PAIRS_AT_ONCE)
        scores[batch] = (query_vecs[rows[batch]] * cand_vecs[columns[batch]]).sum(
            axis=1
        )
    scores /= query_norms[rows] * cand_norms[columns]
    top_k = np.lexsort((cand_ids[columns], -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return pa.table(
        {
            "query_id": query_ids[rows[top_k]],
            "vec_id": cand_ids[columns[top_k]],
            "score": scores[top_k],
        }
    )


def _rerank_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest candidates whose bucket offset (``place``) is set in the query's ``mask``."""
    masks = queries["mask"].to_numpy()
    offsets = candidates["place"].to_numpy()
    results = [_EMPTY_PAIRS]
    for offset in np.unique(offsets):
        if len(bucket_queries := queries.filter(masks >> offset & 1 == 1)):
            bucket = candidates.filter(offsets == offset).combine_chunks()
            results += [
                _find_exact_neighbours(bucket_queries, batch, k)
                for batch in bucket.to_batches(VECTORS_AT_ONCE)
            ]
    pairs = (
        pa.concat_tables(results)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
    )
    sort_keys = [
        ("query_id", "ascending"),
        ("score", "descending"),
        ("vec_id", "ascending"),
    ]
    ordered = pairs.rename_columns({"score_max": "score"}).sort_by(sort_keys)
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(ordered)) - np.searchsorted(query_ids, query_ids) < k
    )


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    distinct = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_k_per_group(distinct, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _probe_buckets(
    hashing: CrossPolytopeHash, count: int, vectors: pa.Array | pa.ChunkedArray
) -> np.ndarray:
    """Return the buckets to probe, ignoring components beyond the index width, where indexed vectors are zero."""
    matrix, norms = _to_matrix_with_norms(
        vectors, pc.max(pc.list_value_length(vectors)).as_py() or 1
    )
    return hashing.probe((matrix / norms[:, None])[:, : hashing.width], count)


def _assign_buckets(hashing: CrossPolytopeHash) -> Column:
    return map_batches(
        lambda vectors: list(_probe_buckets(hashing, 1, vectors)[:, :, 0]),
        "array<long>",
        col("vector"),
    )


def _probe_bucket_groups(
    hashing: CrossPolytopeHash, num_probes: int, group_size: int
) -> Column:
    """Return the bucket groups a query probes, each with a bitmask of its probed buckets."""

    def group_buckets(buckets: np.ndarray) -> list[tuple[int, int]]:
        groups, offsets = np.divmod(np.sort(buckets, axis=None), group_size)
        starts = np.flatnonzero(np.diff(groups, prepend=-1))
        return list(
            zip(
                groups[starts].tolist(),
                np.bitwise_or.reduceat(1 << offsets, starts).tolist(),
            )
        )

    def probe_batch(vectors: pa.Array) -> list[list[tuple[int, int]]]:
        blocks = (
            vectors.slice(start, QUERIES_AT_ONCE)
            for start in range(0, len(vectors), QUERIES_AT_ONCE)
        )
        return [
            group_buckets(buckets)
            for block in blocks
            for buckets in _probe_buckets(hashing, num_probes, block)
        ]

    return map_batches(
        probe_batch, "array<struct<shelf: long, mask: long>>", col("vector")
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of materialized (vec_id, vector, buckets) rows for ``k``-nearest-neighbour search."""

    rows: DataFrame
    size: int
    hashing: CrossPolytopeHash
    k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        tables: int = 4,
        seed: int = 0,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> NeighbourIndex:
        """Build an index, reading only the ``vec_id`` and ``vector`` columns.

        Rows are dropped if the id is null or the vector is null, empty, zero or has a null or non-finite
        component. Shorter vectors are treated as zero-padded, and rows are deduplicated. Among identical
        vectors, only the ``k + 1`` smallest ids can appear in a result, so only those are indexed.

        A search shuffles each probed vector once per table. Fewer ``tables`` need more probes for the same recall.
        """
        window = Window.partitionBy("vector").orderBy("vec_id")
        ranked = _filter_valid_vectors(vectors, vec_id, vector).withColumns(
            {
                "id_no": dense_rank().over(window),
                "is_repeat": row_number().over(window) > rank().over(window),
            }
        )
        deduplicated = ranked.filter(
            (col("id_no") <= k + 1) & ~col("is_repeat")
        ).select("vec_id", "vector")
        shape = array(F.count("*"), F.max(F.size("vector")))
        materialized, (size, dimensions) = materialize_with_metric(deduplicated, shape)
        bits = max((size // BUCKET_VECTORS).bit_length() - 1, MIN_BITS)
        hashing = CrossPolytopeHash(dimensions or 1, tables, bits, seed)
        return cls(
            materialize(materialized.withColumn("buckets", _assign_buckets(hashing))),
            size,
            hashing,
            k,
        )

    def search(
        self,
        queries: DataFrame,
        recall: float = 0.97,
        max_tuning_queries: int = 256,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's approximate top ``k``, excluding its own id.

        ``score`` is the exact cosine similarity in double precision, with ties broken by the smaller id.
        Queries are validated like indexed vectors, and those with the same id share one result set. An
        empty index or query table returns no rows.

        The probe count is the minimum that reaches ``recall`` against brute force on a sample of at most
        ``max_tuning_queries`` queries. Queries with fewer than ``k`` results are retried with more
        probes until they have enough or have searched the whole index.
        """
        pending, count = materialize_with_metric(
            _filter_valid_vectors(queries, vec_id, vector).distinct(), F.count("*")
        )
        row_hash = xxhash64("vec_id", "vector")
        sample = pending.filter(
            pmod(row_hash, lit(max(count // max_tuning_queries, 1))) == 0
        )
        num_probes = self.probes_for(
            sample.orderBy(row_hash).limit(max_tuning_queries), recall
        )
        results = []
        while True:
            neighbours = materialize(
                _rank_top_k(self._rerank_shelves(pending, num_probes), self.k)
            )
            complete = neighbours.filter(col("rank") == min(self.k, self.size)).select(
                "query_id"
            )
            pending = pending.join(
                complete.withColumnRenamed("query_id", "vec_id"), "vec_id", "left_anti"
            )
            if num_probes >= self.hashing.buckets or pending.isEmpty():
                return functools.reduce(DataFrame.unionByName, results, neighbours)
            results.append(neighbours.join(complete, "query_id", "left_semi"))
            num_probes *= 8

    def probes_for(self, sample_queries: DataFrame, recall: float) -> int:
        """Return the minimum probes per table that reach ``recall`` on a small sample of (vec_id, vector) rows."""
        sample, k = sample_queries.toArrow(), self.k

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_exact_neighbours(sample, batch, k).to_batches()

        ground_truth = _rank_top_k(
            self.rows.select("vec_id", "vector").mapInArrow(scan, _PAIR_SCHEMA), k
        )
        true_buckets = (
            self.rows.join(broadcast(ground_truth), "vec_id")
            .select("query_id", "buckets")
            .collect()
        )
        row_by_id = {
            query_id: row for row, query_id in enumerate(sample["vec_id"].to_pylist())
        }
        max_probes = 16
        while True:
            probe_order = _probe_buckets(self.hashing, max_probes, sample["vector"])
            cumulative_hits = np.zeros(probe_order.shape[2])
            for query_id, buckets in true_buckets:
                cumulative_hits += np.logical_or.accumulate(
                    (probe_order[row_by_id[query_id]].T == buckets).any(axis=1)
                )
            if cumulative_hits[-1] >= min(recall, 1) * len(true_buckets):
                return (
                    int(
                        np.argmax(cumulative_hits >= min(recall, 1) * len(true_buckets))
                    )
                    + 1
                )
            max_probes *= 4

    def _rerank_shelves(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return the top pairs per tile. A tile compares subsets of a bucket group's vectors and queries."""
        tile_vectors = min(TILE_VECTORS, max(TILE_COMPONENTS // self.hashing.width, 1))
        buckets_per_tile = max(tile_vectors // (2 * BUCKET_VECTORS), 1)
        group_size = min(
            buckets_per_tile,
            self.hashing.buckets // MIN_BUCKET_GROUPS_PER_TABLE,
            MASK_BITS,
        )

        with_probes = materialize(
            queries.withColumn(
                "visits", _probe_bucket_groups(self.hashing, num_probes, group_size)
            )
        )
        query_probes = with_probes.select("vec_id", "vector", inline("visits"))
        candidates = self.rows.withColumn("bucket", explode("buckets")).selectExpr(
            "vec_id",
            "vector",
            f"bucket DIV {group_size} AS shelf",
            f"bucket % {group_size} AS place",
        )
        query_splits = query_probes.groupBy("shelf").agg(
            ceil(F.count("*") / TILE_QUERIES).alias("rows"),
            bit_or("mask").alias("probed"),
        )
        candidate_splits = candidates.groupBy("shelf").agg(
            ceil(F.count("*") / tile_vectors).alias("columns")
        )
        tiling = LookupTable.of(candidate_splits.join(query_splits, "shelf"))

        def group_by_tile(df: DataFrame, salt_col: str, replicate_col: str):
            tile_coords = {
                salt_col: pmod(xxhash64("vec_id", "vector"), salt_col),
                replicate_col: explode(sequence(lit(0), col(replicate_col) - 1)),
            }
            return (
                df.drop("probed")
                .withColumns(tile_coords)
                .groupBy("shelf", "rows", "columns")
            )

        matched_queries = tiling.join_to(query_probes, ["shelf"])
        probed_candidates = tiling.join_to(candidates, ["shelf"]).filter(
            "bit_get(probed, int(place)) = 1"
        )
        cogrouped = group_by_tile(matched_queries, "rows", "columns").cogroup(
            group_by_tile(probed_candidates, "columns", "rows")
        )
        k = self.k
        return cogrouped.applyInArrow(
            lambda left, right: _rerank_tile(left, right, k), _PAIR_SCHEMA
        )
