"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from flowloom.operators.flow_json import get_accepted_flows, parse_flow_lines
from flowloom.operators.reports import find_flows
from flowloom.operators.scaling import LookupTable, top_k_per_group
from flowloom.plans.ingest import FlowLoader
from flowloom.plans.maintenance import append_by_date
from flowloom.queries import anomalies, decoding, inspection, metering, traffic
from flowloom.sources.tables import load_table
from tests.support import NO_BROADCAST_CONF, get_executed_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def count_python_operators(plan):
    return len(re.findall(r"EvalPython|MapInArrow|InPandas", plan))


def test_ingest_parses_json_once_without_shuffling(spark, folders, tmp_path):
    prefixes = [
        load_table(spark, folders["odd"], name)
        for name in ("asn_prefixes", "country_prefixes")
    ]
    records = get_accepted_flows(
        parse_flow_lines(load_table(spark, folders["odd"], "flow_lines"))
    )
    plan = get_executed_plan(
        FlowLoader(spark, str(tmp_path), *prefixes).table_rows(records)
    )
    assert (count_shuffles(plan), count_python_operators(plan)) == (0, 0)
    assert (
        plan.count("from_json("),
        plan.count("BroadcastHashJoin"),
        plan.count("Join"),
    ) == (1, 2, 2)


@pytest.mark.parametrize(
    "query, in_python",
    [
        (inspection.extract_fields, 0),
        (inspection.match_signatures, 0),
        (decoding.tls_handshakes, 0),
        (decoding.ssh_handshakes, 0),
        (decoding.dnp3_messages, 0),
        (decoding.smtp_messages, 0),
        (decoding.dns_records, 1),
        (decoding.tls_certificates, 1),
        (anomalies.score_flows, 1),
    ],
)
def test_per_flow_queries_do_not_shuffle(spark, folders, query, in_python):
    plan = get_executed_plan(query(spark, folders["odd"]))
    assert (count_shuffles(plan), count_python_operators(plan)) == (0, in_python)


def test_score_filter_does_not_recompute_scores(spark, folders):
    assert (
        count_python_operators(
            get_executed_plan(
                anomalies.score_flows(spark, folders["odd"]).where("score > 8")
            )
        )
        == 1
    )


def test_flow_counters_prune_payload_columns(spark, folders):
    plan = get_executed_plan(metering.meter_flows(spark, folders["odd"]))
    assert (
        "substring(payload" not in plan
        and "listagg" not in plan
        and not count_python_operators(plan)
    )


@pytest.mark.parametrize("query", [traffic.top_talkers, anomalies.top_anomalies])
def test_top_k_limit_is_applied_before_shuffle(spark, folders, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, folders["odd"]))
    )


def test_top_k_is_exact_for_large_k(spark):
    ranked_df = top_k_per_group(
        spark.range(5000).withColumn("key", lit(1)), ["key"], [desc("id")], 1500
    )
    assert sorted((row.rank_no, row.id) for row in ranked_df.collect()) == [
        (n, 5000 - n) for n in range(1, 1501)
    ]


def test_search_prunes_date_partitions(spark, folders, tmp_path):
    flows = append_by_date(load_table(spark, folders["odd"], "flows"), str(tmp_path))
    expected = flows.where(
        "flow_date IN ('2024-03-08', '2024-03-09') AND dport = 22"
    ).count()
    # Deliberately corrupt the out-of-range partitions so that scanning them would fail.
    for file in tmp_path.glob("flow_date=2024-03-?[017]/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert (
        find_flows(
            flows, datetime(2024, 3, 8), datetime(2024, 3, 10), "dport = 22"
        ).count()
        == expected
        > 0
    )


@pytest.mark.parametrize("hot_key", ["7L", "bigint(NULL)"])
def test_large_lookup_join_distributes_hot_key_across_tasks(spark, configure, hot_key):
    configure(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    facts = spark.range(0, 9000, numPartitions=64).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    joined_df = LookupTable.of(
        spark.range(9000).selectExpr("id AS key", "-id AS value")
    ).join_to(facts, ["key"], "left")
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert joined_df.where("value <=> -key").count() == joined_df.count() == 9000
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 9000 / 5
    )
