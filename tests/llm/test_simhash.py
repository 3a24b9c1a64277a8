"""Test SimHash clustering against a reference that builds fingerprints bit by bit and compares all pairs."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from flowloom.llm import queries
from flowloom.llm.popcount_grid import (
    embed_fingerprints,
    segment_masks,
    build_spanning_edges,
)
from flowloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, data_dir, read_table


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, 1 if words else 0))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_clusters(docs):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint] and other_id is not None
        ]
        yield dict(
            doc_id=doc_id,
            fingerprint=f"{fingerprint:016x}",
            component_id=min(member_ids, default=None),
        )


def test_matches_brute_force_on_sample_data(spark):
    docs = [(row["doc_id"], row["text"]) for row in read_table(data_dir(), "documents")]
    assert_same_rows(
        queries.near_duplicates(spark, data_dir()), brute_force_clusters(docs)
    )


def test_embedding_distance_equals_manhattan_distance_of_segment_popcounts():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 300), np.uint64)
    masks = segment_masks(1)
    popcounts = [
        np.bitwise_count(side[:, None] & masks).astype(int) for side in (left, right)
    ]
    manhattan = np.bitwise_count(
        embed_fingerprints(left, masks) ^ embed_fingerprints(right, masks)
    )
    assert (manhattan == np.abs(popcounts[0] - popcounts[1]).sum(axis=1)).all()
    assert (manhattan <= np.bitwise_count(left ^ right)).all()


@pytest.mark.parametrize("distance, cell_points", [(4, 60), (7, 8192)])
def test_chains_and_dense_clusters_stay_connected_when_cells_are_split(
    spark, distance, cell_points
):
    rng = random.Random(distance)

    def flip_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    center = rng.getrandbits(64)
    chain = itertools.accumulate(
        rng.choices([distance] * 5 + [distance + 1], k=200), flip_bits, initial=center
    )
    fingerprints = {
        value - 2**63
        for value in [
            *chain,
            *(flip_bits(center, rng.randint(1, 5)) for _ in range(400)),
        ]
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = build_spanning_edges(fingerprints_df, distance, cell_points).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_clique_yields_at_most_one_edge_per_point_per_grid(spark):
    fingerprints = [
        1 << low | 1 << high for low, high in itertools.combinations(range(63), 2)
    ]
    edges = build_spanning_edges(
        spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long"),
        4,
    ).collect()
    assert (
        len(edges) < 5 * len(fingerprints)
        and len(set(reference_components(fingerprints, edges).values())) == 1
    )


@pytest.fixture(scope="module")
def odd_docs():
    text = generate_text(1, 3000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE\x0b",
        "É a",
        "é\xa0a",
        "a b c d",
        text,
        text + " more",
        generate_text(2, 200_000),
    ]
    duplicate_id_docs = [
        (8, text),
        (8, generate_text(3, 50)),
        (9, generate_text(4, 50)),
        (None, text),
        (None, "lost"),
        (None, "Lost"),
    ]
    return [*enumerate(texts), *duplicate_id_docs]


def test_edge_cases_match_brute_force_without_broadcast(spark, configure, odd_docs):
    configure(NO_BROADCAST_CONF)
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(table(spark, "documents", odd_docs))
    )
    hex_df = groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
    assert_same_rows(hex_df, brute_force_clusters(odd_docs))


def test_deduplication_keeps_exactly_one_row_per_group(spark, odd_docs):
    docs_df = with_conflicting_columns(table(spark, "documents", odd_docs))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [odd_docs[index] for index in (0, 3, 5, 6, 7, 8, 10, 12, 13, 16)]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [dict(doc_id=doc_id, text=text) for doc_id, text in expected],
    )
