"""Test that sketch-based queries match exact results within their stated error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from flowloom.operators.reports import estimate_distinct_hosts, find_frequent_services
from flowloom.queries import anomalies, traffic
from tests.brute_force.scoring import online_scores
from tests.support import make_flow, read_table, table

parametrize_datasets = pytest.mark.parametrize("tables", ["sample", "odd", "empty"])


def assert_near_quantile(estimate, values, quantile, rank_error):
    values = sorted(values)
    value_tolerance = abs(estimate) * 1e-9 if isinstance(estimate, float) else 0
    min_rank = bisect_left(values, estimate - value_tolerance) + 1
    max_rank = bisect_right(values, estimate + value_tolerance)
    rank_tolerance = rank_error * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - rank_tolerance
        <= quantile * len(values)
        <= max_rank + rank_tolerance
    )


def assert_host_estimates(rows, flows):
    hosts = defaultdict(set)
    flow_counts = Counter((row["sid"], row["stime"].date()) for row in flows)
    for row in flows:
        hosts[row["sid"], row["stime"].date()] |= {row["saddr"], row["daddr"]}
    assert {(row.sid, row.flow_date): row.flow_count for row in rows} == flow_counts
    for row in rows:
        daily_hosts = [
            hosts[row.sid, row.flow_date - timedelta(days=days_ago)]
            for days_ago in range(7)
        ]
        assert [row.day_hosts, row.week_hosts] == pytest.approx(
            [len(daily_hosts[0]), len(set().union(*daily_hosts))], rel=0.05, abs=2
        )


def assert_heavy_services(rows, flows):
    exact_counts = Counter((row["daddr"], row["proto"], row["dport"]) for row in flows)
    approx_counts = {
        (row.daddr, row.proto, row.dport): row.approx_flows for row in rows
    }
    assert {
        service
        for service, count in exact_counts.items()
        if count >= 0.005 * len(flows)
    } <= approx_counts.keys()
    for service, estimate in approx_counts.items():
        assert exact_counts[service] >= 0.004 * len(flows) and abs(
            estimate - exact_counts[service]
        ) <= 0.001 * len(flows)


@parametrize_datasets
def test_distinct_host_counts_within_error_bounds(spark, folders, tables):
    assert_host_estimates(
        traffic.approx_distinct_hosts(spark, folders[tables]).collect(),
        read_table(folders[tables], "flows"),
    )


@parametrize_datasets
def test_heavy_hitter_services_within_error_bounds(spark, folders, tables):
    assert_heavy_services(
        traffic.heavy_hitter_services(spark, folders[tables]).collect(),
        read_table(folders[tables], "flows"),
    )


def test_sketches_within_error_bounds_at_high_cardinality(spark):
    destinations = [f"host {n}" for n in range(40_000)] + [
        f"busy {count}" for count in range(150, 260, 10) for _ in range(count)
    ]
    random.Random(0).shuffle(destinations)
    flows = [
        make_flow(n, seconds=n % 2 * 86400, daddr=destination)
        for n, destination in enumerate(destinations)
    ]
    assert_heavy_services(
        find_frequent_services(table(spark, "flows", flows)).collect(), flows
    )
    assert_host_estimates(
        estimate_distinct_hosts(table(spark, "flows", flows)).collect(), flows
    )


@parametrize_datasets
def test_flow_size_quantiles_within_error_bounds(spark, folders, tables):
    metrics_by_label = defaultdict(list)
    for row in read_table(folders[tables], "flows"):
        metrics_by_label[row["applabel"]].append(
            (
                row["sbytes"] + row["dbytes"],
                (row["ltime"] - row["stime"]) // timedelta(milliseconds=1),
            )
        )
    rows = traffic.flow_size_quantiles(spark, folders[tables]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (label, percentile, len(metrics))
        for label, metrics in metrics_by_label.items()
        for percentile in (50, 95, 99)
    )
    for row in rows:
        for estimate, values in zip(
            [row.size_bytes, row.duration_ms], zip(*metrics_by_label[row.applabel])
        ):
            assert_near_quantile(estimate, values, row.per_cent / 100, 0.005)


@parametrize_datasets
def test_score_thresholds_within_error_bounds(spark, folders, tables):
    flows, models = (
        read_table(folders[tables], name) for name in ("flows", "anomaly_models")
    )
    scores_by_sensor = defaultdict(list)
    for row in online_scores(
        [row for row in flows if row["sid"] in {model["sid"] for model in models}],
        models,
        absorb_below=0,
    ):
        scores_by_sensor[row["sid"]].append(row["score"])
    rows = anomalies.score_thresholds(spark, folders[tables]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (sid, per_mille, len(scores))
        for sid, scores in scores_by_sensor.items()
        for per_mille in (900, 990, 999)
    )
    for row in rows:
        assert_near_quantile(
            row.threshold, scores_by_sensor[row.sid], row.per_mille / 1000, 0.0005
        )
