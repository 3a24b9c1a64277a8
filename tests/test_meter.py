"""Tests that flow metering matches a per-packet reference implementation, regardless of slice size."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from flowloom.functions.entropy import byte_entropy
from flowloom.operators.flow_json import build_flow_documents
from flowloom.operators.frames import decode_frames
from flowloom.operators.meter import meter_packets
from flowloom.operators.sessionize import MeterSettings, assign_flows
from flowloom.plans.captures import CaptureRun, load_captures
from flowloom.plans.ingest import FlowLoader
from flowloom.queries.metering import classify_applications, packets_to_flow_table
from flowloom.queries.records_sql import tagged_flows_sql
from flowloom.schemas import ENDPOINT_TAG_FIELDS
from flowloom.sources.captures import find_captures, read_frames, split_captures
from flowloom.sources.tables import load_table, read_flow_table
from tests import odd_tables, support
from tests.brute_force.packets import meter, read_capture
from tests.messages import CONVERSATIONS, pcap_file, ethernet_frame
from tests.support import (
    assert_same_rows,
    timestamp_at,
    crash_when_moving_to,
    data_dir,
    read_table,
    collect_rows,
    run_sql,
    table,
    write_table,
)


@pytest.mark.parametrize(
    "slice_seconds, slice_packets",
    [(0.001, 10**6), (45, 10**6), (10_000, 10**6), (300, 2)],
)
def test_flows_are_independent_of_slice_size(spark, slice_seconds, slice_packets):
    packets = odd_tables.packets(random.Random(slice_seconds), count=2500)
    slice_options = dict(
        slice=timedelta(seconds=slice_seconds), slice_packets=slice_packets
    )
    settings = MeterSettings(
        active=timedelta(seconds=700), payload_bytes=900, **slice_options
    )
    expected = list(meter(packets, active=700, payload_bytes=900))
    assert {"close", "active", "idle"} <= {flow["reason"] for flow in expected}
    assert_same_rows(
        meter_packets(table(spark, "packets", packets), settings).drop(
            "spayload", "dpayload"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "gap, settings", [(1, MeterSettings()), (0, MeterSettings(slice_packets=20))]
)
def test_skewed_conversation_is_distributed_across_tasks(
    spark, configure, gap, settings
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (packet,) = odd_tables.packets(random.Random(0), count=1)
    packets = table(
        spark,
        "packets",
        [
            packet
            | dict(packet_id=n, ts=timestamp_at(n * gap), tcp_flags=16, payload=None)
            for n in range(6000)
        ],
    )
    packet_counts = (
        assign_flows(packets, settings)
        .groupBy(spark_partition_id(), "segment")
        .count()
        .collect()
    )
    assert max(row["count"] for row in packet_counts) < 6000 / 4


def test_entropy_of_known_payloads(spark):
    payloads = [None, b"", b"aaaa", b"abab", bytes(range(128)), bytes(range(256))] * 100
    entropy_df = (
        spark.createDataFrame([(data,) for data in payloads], "data binary")
        .coalesce(1)
        .select(byte_entropy("data"))
    )
    assert [row[0] for row in entropy_df.collect()] == [0, 0, 0, 32, 224, 255] * 100


def test_settings_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        MeterSettings(idle=timedelta(0))


def decode_valid_packets(frames):
    return decode_frames(frames).filter("fault IS NULL").drop("fault", "file_name")


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_capture_decoding_matches_reference_parser(spark, folders, tables):
    expected = [
        packet
        for file in read_table(folders[tables], "capture_files")
        for packet in read_capture(file)
    ]
    assert_same_rows(
        decode_valid_packets(
            split_captures(load_table(spark, folders[tables], "capture_files"))
        ),
        expected,
    )


def test_streamed_and_distributed_capture_reads_match_reference_parser(
    spark, folders, tmp_path
):
    files = [
        file | {"sid": "a b"} for file in read_table(folders["odd"], "capture_files")
    ]
    (tmp_path / "a b").mkdir()
    for file in files:
        (tmp_path / "a b" / str(file["file_id"])).write_bytes(file["pcap"])
    captures = find_captures(
        spark, [str(tmp_path)], file_id=col("file_name").cast("bigint")
    )
    assert captures.count() == len(files)
    expected = [packet for file in files for packet in read_capture(file)]
    for size_threshold in (20_000, 25):
        frames = read_frames(captures, size_threshold)
        assert_same_rows(decode_valid_packets(frames), expected)
        assert sorted(
            row.file_id for row in frames.filter("fault IS NOT NULL").collect()
        ) == [2, 4, 5, 6, 7, 11]


def test_capture_run_reports_errors_and_is_idempotent(spark, tmp_path):
    request = ethernet_frame(
        "10.0.0.1", "198.18.0.200", data=CONVERSATIONS["HTTP"][2], flags=2
    )
    reply = ethernet_frame("198.18.0.200", "10.0.0.1", ports=(80, 40000), flags=17)
    contents = {
        "first": pcap_file([request]),
        "cut off": pcap_file([reply, reply], start=1_710_000_005)[:-1],
        "empty": b"",
        "text": b"no capture at all, only some text",
        "radio": pcap_file([request], link_type=105),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    captures = find_captures(
        spark, [str(tmp_path / name) for name in contents], "north"
    )
    for _ in range(2):
        load_captures(
            captures,
            f"{tmp_path}/work",
            FlowLoader(spark, f"{tmp_path}/flows"),
            classify=True,
        )
    run = CaptureRun(captures, f"{tmp_path}/work", classify=True)
    expected_errors = {
        "cut off": "cut_off",
        "empty": "not_pcap",
        "text": "not_pcap",
        "radio": "not_ethernet",
    }
    assert sorted(
        (row.file_name, row.fault) for row in run.faults().collect()
    ) == sorted(expected_errors.items())
    (flow,) = read_flow_table(spark, str(tmp_path / "flows")).collect()
    assert (flow.sid, flow.spkts, flow.dpkts, flow.reason, flow.applabel) == (
        "north",
        1,
        1,
        "close",
        "http.plant",
    )
    assert flow.stime.microsecond == 123_000


def test_reload_with_additional_captures_or_changed_options(spark, tmp_path):
    def add_capture(capture_no):
        (tmp_path / f"{capture_no}.pcap").write_bytes(
            pcap_file([ethernet_frame(f"10.0.0.{capture_no}", "10.0.0.9")])
        )
        return find_captures(spark, [f"{tmp_path}/*.pcap"], "north")

    def load(captures, **options):
        load_captures(
            captures,
            f"{tmp_path}/work",
            FlowLoader(spark, f"{tmp_path}/flows"),
            **options,
        )

    initial_captures = add_capture(1)
    with crash_when_moving_to("flows_ledger/_batches"):
        load(initial_captures)
    load(add_capture(2))
    stored_rows = read_flow_table(spark, f"{tmp_path}/flows").collect()
    assert sorted(row.saddr for row in stored_rows) == ["10.0.0.1", "10.0.0.2"]
    with pytest.raises(ValueError, match="already holds .* classify=False"):
        load(initial_captures, classify=True)
    assert (
        CaptureRun(initial_captures, f"{tmp_path}/work", classify=True)
        .flows()
        .first()
        .applabel
        == "http.unknown"
    )


def test_classifier_labels_synthetic_flows(spark, tmp_path):
    cases = {
        CONVERSATIONS["HTTP"][:3]: ("HTTP", "Plant", "http.plant"),
        CONVERSATIONS["Modbus"][:3]: ("Modbus", "Unknown", "modbus.unknown"),
        (17, 9, b"noise"): ("Unknown", "Unknown", ""),
    }
    packets = [
        support.make_packet(n, n, **dict(zip(("proto", "dport", "payload"), case)))
        for n, case in enumerate(cases)
    ]
    write_table(tmp_path / "packets.parquet", "packets", packets)
    classified_df = classify_applications(spark, str(tmp_path)).orderBy(
        "first_packet_id"
    )
    assert classified_df.select(
        "l7_protocol", "l7_sub_protocol", "applabel"
    ).collect() == list(cases.values())


def test_default_pipeline_stores_all_metered_flows_with_labels_and_tags(
    spark, tmp_path
):
    folder = data_dir("sf0.001")
    expected = list(meter(read_table(folder, "packets")))
    for flow in expected:
        del flow["first_packet_id"]
        flow.update(
            {
                name: flow[name] - timedelta(microseconds=flow[name].microsecond % 1000)
                for name in ("stime", "ltime")
            }
        )
    stored_df = packets_to_flow_table(spark, folder)
    assert_same_rows(stored_df.select(*expected[0]), expected)

    classified_df = classify_applications(spark, folder).cache()
    key_cols = ["sid", "proto", "saddr", "sport", "daddr", "dport"]
    assert_same_rows(
        stored_df.select(*key_cols, "applabel"),
        collect_rows(classified_df.select(*key_cols, "applabel")),
    )
    exported_protocols = build_flow_documents(stored_df).selectExpr(
        "lower(flows.ndpiL7Protocol)", "lower(flows.ndpiL7SubProtocol)"
    )
    expected_protocols = classified_df.selectExpr(
        "lower(l7_protocol)", "lower(l7_sub_protocol)"
    )
    assert sorted(exported_protocols.collect()) == sorted(expected_protocols.collect())
    stored_df.drop(*ENDPOINT_TAG_FIELDS).write.parquet(f"{tmp_path}/untagged")
    assert_same_rows(
        stored_df,
        run_sql(tagged_flows_sql(f"(FROM '{tmp_path}/untagged/*.parquet')"), folder),
    )
