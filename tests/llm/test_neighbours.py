"""Test nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from flowloom.llm import neighbours, queries
from flowloom.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from flowloom.llm.neighbours import NeighbourIndex
from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    data_dir,
    read_table,
    collect_rows,
)


def brute_force_neighbours(vectors, query_ids, k):
    def cosine(left, right):
        return sum(a * b for a, b in zip(left, right)) / (
            math.hypot(*left) * math.hypot(*right)
        )

    for query_id in query_ids:
        candidates = [
            (-cosine(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors.keys() - {query_id}
        ]
        for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield dict(query_id=query_id, rank=rank, vec_id=vec_id, score=-score)


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("bits", [1, 6, 9])
def test_probing_starts_at_query_bucket_and_visits_each_bucket_once(bits):
    vectors = np.random.default_rng(0).normal(size=(5, 20))
    hasher = CrossPolytopeHash(20, tables=3, bits=bits)
    probes = hasher.probe(vectors, 10**6)
    assert (probes[:, :, :1] == hasher.probe(vectors, 1)).all()
    assert (np.sort(probes.reshape(5, -1)) == np.arange(3 * 2**bits)).all()


def test_similar_vectors_collide_and_unrelated_vectors_rarely_do():
    first, second = np.random.default_rng(1).normal(size=(2, 500, 64))
    hasher = CrossPolytopeHash(64, tables=4, bits=10)
    assert (
        np.mean(hasher.probe(first, 1) == hasher.probe(first + 0.1 * second, 1)) > 0.6
    )
    assert np.mean(hasher.probe(first, 1) == hasher.probe(second, 1)) < 0.01


def test_recall_and_exact_scores_on_sample_data(spark):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table(data_dir("sf0.1"), "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in expected}
    actual = collect_rows(queries.nearest_neighbours(spark, data_dir("sf0.1")))
    matches = [row for row in actual if (row["query_id"], row["vec_id"]) in scores]
    assert len(actual) == len(scores) and len(matches) >= 0.95 * len(scores)
    assert all(
        row["score"] == pytest.approx(scores[row["query_id"], row["vec_id"]], abs=1e-12)
        for row in matches
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = {
        0: [1.0, 0.0],
        1: [2.0, 0.0],
        2: [1.0, 0.0],
        3: [-1.0, 0.0],
        4: [0.0, 1.0, 1.0],
        5: [2.0**100],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [*valid.items(), (0, valid[0]), (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    vectors_df = with_conflicting_columns(table(spark, "embeddings", rows))
    index = NeighbourIndex.build(vectors_df, k=7)
    assert index.size == len(valid)
    assert_same_rows(
        index.search(vectors_df, recall=0.1), brute_force_neighbours(valid, valid, 7)
    )
    assert index.search(vectors_df.filter("vec_id >= 10")).count() == 0


def test_tiling_skewed_buckets_preserves_results(spark, configure, monkeypatch):
    configure(NO_BROADCAST_CONF)
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 40)
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 8)
    rng = np.random.default_rng(2)
    center = rng.normal(size=16)
    points = np.vstack(
        [
            [center] * 100,
            center + 0.02 * rng.normal(size=(100, 16)),
            rng.normal(size=(100, 16)),
        ]
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = table(spark, "embeddings", list(vectors.items()))
    index = NeighbourIndex.build(vectors_df, k=3)
    assert index.size == 204
    assert_same_rows(
        index.search(vectors_df.filter("vec_id % 10 = 0"), recall=1),
        brute_force_neighbours(vectors, range(0, 300, 10), 3),
    )


@pytest.mark.parametrize("bucket_vectors", [256, 2])
def test_candidates_match_members_of_probed_buckets(spark, monkeypatch, bucket_vectors):
    monkeypatch.setattr(neighbours, "BUCKET_VECTORS", bucket_vectors)
    monkeypatch.setattr(NeighbourIndex, "probes_for", lambda *_: 2)
    points = np.random.default_rng(3).normal(size=(1100, 24)).astype(np.float32)
    vectors_df = table(spark, "embeddings", list(enumerate(points.tolist())))
    index = NeighbourIndex.build(vectors_df, k=2)
    probes = index.hashing.probe(
        points / np.linalg.norm(points, axis=1, keepdims=True), 2
    )

    expected = []
    for query_id in range(0, len(points), 10):
        candidates = np.flatnonzero(
            np.isin(probes[:, :, 0], probes[query_id]).any(axis=1)
        ).tolist()
        expected += brute_force_neighbours(
            {vec_id: points[vec_id].tolist() for vec_id in candidates}, [query_id], 2
        )
    assert_same_rows(index.search(vectors_df.filter("vec_id % 10 = 0")), expected)
