"""Tests that streaming output matches batch output regardless of micro-batch boundaries and restarts."""

import os
import random
import re

import pytest

from flowloom.operators.behavior import find_scans, find_unanswered_probes
from flowloom.operators.caches import CERTIFICATE_CACHE_SCHEMA, DNS_CACHE_SCHEMA
from flowloom.operators.fields import explode_extracted_values
from flowloom.plans.export import EXTRACTED_RECORD_SCHEMA
from flowloom.queries import inspection_sql, records_sql, sightings_sql
from flowloom.queries.inspection import stored_inspector, stored_label_rules
from flowloom.sources.spool import read_hourly_json, read_spool, spool_pattern
from flowloom.sources.tables import load_table, read_output
from flowloom.streaming import caches, clock, monitors
from flowloom.streaming.meter import LIVE_FLOW_SCHEMA, open_flow_state, start_meter
from flowloom.streaming.runner import Pace
from flowloom.streaming.scoring import SCORED_FLOW_SCHEMA, start_scoring
from flowloom.streaming.spooling import start_export
from flowloom.streaming.state import KeyedState
from tests.brute_force.packets import meter
from tests.brute_force.scoring import online_scores
from tests.feeds import BatchFeeder
from tests.support import (
    NO_BROADCAST_CONF,
    assert_io_is_incremental,
    assert_same_rows,
    timestamp_at,
    measure_io,
    make_flow,
    make_packet,
    read_table,
    collect_rows,
    run_sql,
    list_visible_files,
    with_heartbeats,
)


def make_dns_answers(*seconds, name="a"):
    return [
        dict(
            ts=timestamp_at(second),
            rr_name=name,
            rr_type=1,
            rr_value="b",
            is_response=True,
        )
        for second in seconds
    ]


def read_emitted_flows(spark, feeder):
    return sorted(
        read_output(spark, feeder.output, LIVE_FLOW_SCHEMA)
        .select("first_packet_id", "spkts", "applabel")
        .collect()
    )


def test_live_meter(spark, folders, tmp_path):
    packets = read_table(folders["odd"], "packets")
    feeder = BatchFeeder(spark, tmp_path, "packets", start_meter)
    feeder.send_in_order(
        with_heartbeats(packets), ["ts", "packet_id"], crash_at="open_flows/versions"
    )
    assert_same_rows(
        read_output(spark, feeder.output, LIVE_FLOW_SCHEMA).drop("applabel"),
        meter(packets, live=True),
    )
    assert open_flow_state(spark, feeder.checkpoint).read().count() == len(
        {row["sid"] for row in packets}
    )


def test_live_meter_emits_incrementally_and_keeps_late_packets(spark, tmp_path):
    def make_ssh_packet(*args, **overrides):
        return make_packet(*args, payload=b"SSH-2.0-x\n", **overrides)

    feeder = BatchFeeder(spark, tmp_path, "packets", start_meter, classify=True)
    feeder.send(
        [
            make_ssh_packet(1, 0, vlan=1),
            make_ssh_packet(2, 1000),
            make_ssh_packet(3, 1001),
        ]
    )
    assert read_emitted_flows(spark, feeder) == [(1, 1, "ssh.unknown")]
    feeder.send(
        with_heartbeats([make_ssh_packet(4, 1, vlan=1), make_ssh_packet(5, 999)])
    )
    assert read_emitted_flows(spark, feeder) == [
        (1, 1, "ssh.unknown"),
        (4, 1, "ssh.unknown"),
        (5, 3, "ssh.unknown"),
    ]


def test_sensor_clock_skew_and_future_timestamps_do_not_split_flows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(clock, "SILENT_BATCHES", 1)
    feeder = BatchFeeder(spark, tmp_path, "packets", start_meter)
    clock_skewed_packets = [
        make_packet(8, 600, sid="south"),
        make_packet(9, 601, sid="south"),
    ]
    feeder.send(
        [
            make_packet(1, 0),
            make_packet(2, 1),
            make_packet(7, 86400),
            *clock_skewed_packets,
        ]
    )
    feeder.send(with_heartbeats([make_packet(3, 10)]))
    # The sensor whose clock was ahead is now idle, so its flow is closed too.
    assert read_emitted_flows(spark, feeder) == [(1, 3, ""), (7, 1, ""), (8, 2, "")]


def test_batch_size_limit_does_not_affect_output_when_files_overlap_in_time(
    spark, tmp_path
):
    feeder = BatchFeeder(
        spark, tmp_path, "packets", start_meter, pace=Pace(None, max_bytes=1)
    )
    feeder.deliver(
        [make_packet(1, 0), make_packet(2, 2000, vlan=1), make_packet(3, 2001, vlan=1)]
    )
    feeder.send(with_heartbeats([make_packet(4, 10)]))
    assert read_emitted_flows(spark, feeder) == [(1, 2, ""), (2, 2, "")]


@pytest.mark.parametrize(
    "name, start, rows",
    [
        (
            "packets",
            start_meter,
            lambda n, random_bytes: make_packet(
                n, n % 2, sport=n, payload=random_bytes(2000)
            ),
        ),
        (
            "dns_sightings",
            caches.start_dns_cache,
            lambda n, random_bytes: make_dns_answers(
                n % 2, name=random_bytes(100).hex()
            )[0],
        ),
        (
            "flows",
            monitors.start_scan_alerts,
            lambda n, random_bytes: make_flow(
                n, n // 10, dpkts=0, daddr=random_bytes(100).hex()
            ),
        ),
    ],
    ids=["meter", "dns", "scans"],
)
def test_small_batch_io_stays_incremental_as_history_grows(
    spark, tmp_path, name, start, rows
):
    def measure_batch_io(history_size):
        feeder = BatchFeeder(spark, tmp_path / str(history_size), name, start)
        random_bytes = random.Random(0).randbytes
        feeder.send([rows(n, random_bytes) for n in range(history_size)])
        return measure_io(
            spark,
            feeder.checkpoint,
            lambda: feeder.send([rows(n, random_bytes) for n in range(50_000, 50_010)]),
        )

    assert_io_is_incremental(measure_batch_io(2_000), measure_batch_io(20_000))


def test_dns_cache(spark, folders, tmp_path):
    sightings = read_table(folders["odd"], "dns_sightings")
    feeder = BatchFeeder(spark, tmp_path, "dns_sightings", caches.start_dns_cache)
    feeder.send_in_order(
        with_heartbeats(sightings), ["ts"], crash_at="open_runs/versions"
    )
    assert_same_rows(
        read_hourly_json(spark, feeder.output, DNS_CACHE_SCHEMA),
        run_sql(sightings_sql.DNS_RUNS, folders["odd"]),
    )
    assert (
        KeyedState(
            spark, f"{feeder.checkpoint}/open_runs", DNS_CACHE_SCHEMA, ["hour_start"]
        )
        .read()
        .count()
        == 1
    )


def test_dns_runs_flush_at_max_hits_with_unique_run_numbers(spark, tmp_path):
    def read_emitted_runs():
        return sorted(
            read_hourly_json(spark, feeder.output, DNS_CACHE_SCHEMA)
            .select("run_no", "hits", "first_seen")
            .collect()
        )

    feeder = BatchFeeder(
        spark, tmp_path, "dns_sightings", caches.start_dns_cache, max_hits=2
    )
    feeder.send(make_dns_answers(1, 2, 3, 86400))
    assert read_emitted_runs() == [(1, 2, timestamp_at(1))]
    feeder.send(make_dns_answers(4, 5, 9000) + make_dns_answers(9001, name="other"))
    assert read_emitted_runs() == [
        (1, 2, timestamp_at(1)),
        (2, 2, timestamp_at(3)),
        (3, 1, timestamp_at(5)),
    ]
    feeder.send(make_dns_answers(6), crash_at="clocks/versions")
    assert read_emitted_runs()[3:] == [(4, 1, timestamp_at(6))]


def test_certificate_cache(spark, folders, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, "cert_sightings", caches.start_certificate_cache
    )
    sightings = read_table(folders["odd"], "cert_sightings")
    feeder.send_in_order(sightings, ["ts"], cuts=(0.3, 0.9))
    feeder.send(with_heartbeats(sightings)[len(sightings) :], crash_at="output/hour=")
    expected_rows = run_sql(sightings_sql.HOURLY_CERTIFICATES, folders["odd"])
    assert_same_rows(
        read_hourly_json(spark, feeder.output, CERTIFICATE_CACHE_SCHEMA), expected_rows
    )
    partitions = {
        name.partition("/tls-")[0] for name in list_visible_files(feeder.output)
    }
    assert partitions == {f"hour=2024-03-10T{hour:02}" for hour in (0, 1, 9)}


def test_certificate_cache_counts_future_rows_late_rows_and_old_files(spark, tmp_path):
    def make_cert_sightings(*seconds):
        return [
            dict(ts=timestamp_at(second), issuer="i", serial_no="1")
            for second in seconds
        ]

    feeder = BatchFeeder(
        spark, tmp_path, "cert_sightings", caches.start_certificate_cache
    )
    feeder.send(make_cert_sightings(1, 2, 86400))
    feeder.send(with_heartbeats(make_cert_sightings(3, 4)))
    os.utime(feeder.deliver(make_cert_sightings(5)), (1, 1))
    feeder.run()
    records_df = read_hourly_json(
        spark, feeder.output, CERTIFICATE_CACHE_SCHEMA
    ).select("first_seen", "hits")
    assert sorted(records_df.collect()) == [
        (timestamp_at(1), 4),
        (timestamp_at(5), 1),
        (timestamp_at(86400), 1),
    ]


def test_field_export(spark, folders, tmp_path):
    feeder = BatchFeeder(
        spark,
        tmp_path,
        "payloads",
        caches.start_field_export,
        inspector=stored_inspector(spark, folders["odd"]),
    )
    feeder.send(read_table(folders["odd"], "payloads"), crash_at="output/hour=")
    values_df = explode_extracted_values(
        read_hourly_json(spark, feeder.output, EXTRACTED_RECORD_SCHEMA)
    ).drop("option_group")
    assert_same_rows(
        values_df, run_sql(inspection_sql.EXTRACTED_VALUES, folders["odd"])
    )


def test_flow_export(spark, folders, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, "flows", start_export)
    feeder.send_in_order(
        read_table(folders["odd"], "flows"), ["flow_id"], crash_at="sid=north/flow."
    )
    lines_df = read_spool(spark, spool_pattern(feeder.output)).select(
        "sid", "json_line"
    )
    assert_same_rows(
        lines_df, run_sql(records_sql.DEFAULT_PROFILE_LINES, folders["odd"])
    )
    assert all(
        re.fullmatch(r"sid=.*/flow\.\d{14}-[\w.-]+\.json", name)
        for name in list_visible_files(feeder.output)
    )


def test_cache_profile_export_includes_labels_and_requires_payloads(
    spark, folders, tmp_path
):
    rules = stored_label_rules(spark, folders["odd"])
    label_options = dict(
        payloads=f"{folders['odd']}/payloads.parquet", label_rules=rules
    )
    feeder = BatchFeeder(
        spark, tmp_path, "flows", start_export, profile="cache", **label_options
    )
    feeder.send_in_order(read_table(folders["odd"], "flows"), ["stime"])
    lines_df = read_spool(spark, spool_pattern(feeder.output)).select(
        "sid", "json_line"
    )
    assert_same_rows(lines_df, run_sql(records_sql.CACHE_PROFILE_LINES, folders["odd"]))
    with pytest.raises(ValueError, match="needs payloads"):
        BatchFeeder(spark, tmp_path, "flows", start_export, profile="cache").run()


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "joined"]
)
def test_online_scoring(spark, folders, tmp_path, configure, settings):
    configure(settings)
    flows = read_table(folders["odd"], "flows")
    feeder = BatchFeeder(
        spark,
        tmp_path,
        "flows",
        start_scoring,
        models=load_table(spark, folders["odd"], "anomaly_models"),
    )
    feeder.send_in_order(flows, ["stime", "flow_id"], cuts=(0.03, 0.7))
    expected_rows = list(
        online_scores(flows, read_table(folders["odd"], "anomaly_models"))
    )
    assert {row["absorbed"] for row in expected_rows if row["model_name"]} == {
        True,
        False,
    }
    assert_same_rows(
        read_output(spark, feeder.output, SCORED_FLOW_SCHEMA), expected_rows
    )


def test_traffic_totals(spark, folders, tmp_path):
    feeder = BatchFeeder(spark, tmp_path, "flows", monitors.start_traffic_totals)
    feeder.send_in_order(
        read_table(folders["odd"], "flows"), ["flow_id"], crash_at="output/versions"
    )
    expected_df = spark.sql(
        """SELECT sid, proto, window.start AS window_start, count(*) AS flow_count,
            sum(sbytes + dbytes) AS total_bytes, sum(spkts + dpkts) AS total_packets
        FROM {flows} GROUP BY sid, proto, window(stime, '1 hour', '15 minutes')""",
        flows=load_table(spark, folders["odd"], "flows"),
    )
    assert_same_rows(
        monitors.traffic_table(spark, feeder.output).read(), collect_rows(expected_df)
    )


def test_scan_alerts(spark, folders, tmp_path):
    feeder = BatchFeeder(
        spark, tmp_path, "flows", monitors.start_scan_alerts, min_targets=5
    )
    feeder.send_in_order(
        read_table(folders["odd"], "flows"), ["flow_id"], crash_at="output/versions"
    )
    alerts = collect_rows(monitors.alert_table(spark, feeder.output).read())
    assert_same_rows(
        find_scans(
            find_unanswered_probes(load_table(spark, folders["odd"], "flows")),
            min_targets=5,
        ),
        alerts,
    )
    counts = sorted(
        (row["target_count"], row["host_count"], row["port_count"], row["scan_kind"])
        for row in alerts
    )
    assert counts == [(25, 1, 25, "ports"), (25, 5, 5, "hosts")]
