"""Test source mixing: targets, balance, inclusion probabilities and determinism."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from flowloom.llm import mixing, queries
from flowloom.llm.mixing import (
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    plan_mix,
    assign_cyclic_weights,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    data_dir,
    read_table,
    collect_rows,
)


def reference_targets(totals):
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, budget = {}, Fraction(3, 2) * sum(totals.values())
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * totals[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * totals[source]
            budget -= targets[source]
            del weights[source]


def assert_mix_meets_targets(plan, docs):
    sizes = defaultdict(list)
    for _, text, _, source in docs:
        sizes[source].append(len((text or "").encode().split()))
    assert len(plan) == len(docs)
    for source, target in reference_targets(
        {source: sum(counts) for source, counts in sizes.items()}
    ).items():
        rows = [row for row in plan if row["source"] == source]
        assert sorted(row["size"] for row in rows) == sorted(sizes[source])
        assert all(
            row["source_size"] == sum(sizes[source])
            and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(
            row["copies"] in (0, 1, 2) and row["taken"] == row["copies"] * row["size"]
            for row in rows
        )
        assert abs(sum(row["taken"] for row in rows) - target) <= min(
            max(sizes[source]) / 2, 0.02 * target + 3
        )
        assert (
            abs(
                sum(row["copies"] for row in rows)
                - len(rows) * target / (sum(sizes[source]) or 1)
            )
            <= 2
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = random.Random(0)
    sizes = sorted([0, 7, 7, 7, 7, 5000] + [rng.randint(1, 300) for _ in range(14)])
    probabilities = [0.0, 1.0] + [rng.random() for _ in sizes[2:]]
    trials = np.array(
        [run_flight_phase(sizes, probabilities, rng) for _ in range(3000)]
    )
    np.testing.assert_allclose(trials.sum(axis=1), sum(probabilities))
    np.testing.assert_allclose(trials @ sizes, np.dot(probabilities, sizes))
    np.testing.assert_allclose(trials.mean(axis=0), probabilities, atol=0.035)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2


def test_landing_phase_minimizes_word_count_error():
    assert run_landing_phase([10, 30, 100], [0.5, 1.0, 0.25]) == (20, [1.0, 1.0, 0.0])


def test_mix_meets_targets_on_sample_data(spark):
    docs = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_table(data_dir(), "documents")
    ]
    assert_mix_meets_targets(collect_rows(queries.source_mix(spark, data_dir())), docs)


def test_mix_handles_edge_cases_and_skewed_source_across_blocks(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(mixing, "BLOCK_UNITS", 32)
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "Z", "é"]
    rows = [
        (n, "w\t" * rng.randint(0, 60), None, rng.choice(sources)) for n in range(1500)
    ]
    rows += [
        (1, None, None, "blank"),
        (2, "", None, "blank"),
        (3, "w " * 5000, None, "a"),
    ]
    rows += [(4, "said again", None, "hot")] * 51 + [(None, "a\xa0b", None, "hot")]
    docs_df = with_conflicting_columns(table(spark, "documents", rows))
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    plan = collect_rows(plan_mix(docs_df, weights_df, 1.5))
    assert_mix_meets_targets(plan, rows)

    configure(NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"})
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, 1.5)
    copies = Counter(
        (row["doc_id"], row["source"], row["size"])
        for row in plan
        for _ in range(row["copies"])
    )
    expected = [
        dict(doc_id=doc_id, source=source, copy_no=copy_no + 1, size="mine")
        for (doc_id, source, _), count in copies.items()
        for copy_no in range(count)
    ]
    assert_same_rows(mixed_df.select("doc_id", "source", "copy_no", "size"), expected)


def test_heavily_duplicated_row_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "PIECE_COPIES", 7)
    docs_df = table(spark, "documents", [(None, "said again", None, "hot")] * 1000)
    weights_df = assign_cyclic_weights(docs_df, (1,))
    plan, mixed = (
        collect_rows(
            transform(docs_df, weights_df, 1.5).withColumn("task", spark_partition_id())
        )
        for transform in (plan_mix, mix_sources)
    )
    assert Counter(row["copies"] for row in plan) == {1: 500, 2: 500}
    assert sorted(row["copy_no"] for row in mixed) == list(range(1, 1501))
    assert all(
        max(Counter(row["task"] for row in rows).values()) < len(rows) / 4
        for rows in (plan, mixed)
    )


def test_weights_cycle_in_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(100).selectExpr(
        "IF(id = 99, NULL, lpad(id, 2, '0')) AS source"
    )
    weights = dict(assign_cyclic_weights(docs_df, (5, 2, 1)).collect())
    assert weights == {
        None if n == 99 else f"{n:02}": (5, 2, 1)[n % 3] for n in range(100)
    }
