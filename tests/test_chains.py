"""End-to-end tests for the streaming and batch pipelines that turn packets into inspection results and incidents."""

from datetime import timedelta

from pyspark.sql.functions import col

from flowloom.operators.anomaly.alerts import group_incidents
from flowloom.operators.caches import CERTIFICATE_CACHE_SCHEMA, DNS_CACHE_SCHEMA
from flowloom.plans.captures import CaptureRun, inspect_capture_list
from flowloom.queries.inspection import stored_inspector
from flowloom.sources.captures import read_capture_list
from flowloom.sources.sinks import BatchId
from flowloom.sources.spool import read_hourly_json
from flowloom.sources.tables import load_table, read_flow_table
from flowloom.streaming.caches import read_cache_outputs, start_cache_mode
from flowloom.streaming.incidents import (
    IncidentTracker,
    incident_table,
    start_detection,
)
from tests.brute_force import chains
from tests.brute_force.packets import meter
from tests.feeds import BatchFeeder
from tests.messages import CONVERSATIONS, pcap_file, ethernet_frame
from tests.support import (
    assert_same_rows,
    crash_when_moving_to,
    make_flow,
    read_table,
    collect_rows,
    table,
    with_heartbeats,
    write_lines,
)


def split_batches_with_clock_skew(packets):
    median_ts = sorted(row["ts"] for row in packets)[len(packets) // 2]

    def is_in_first_batch(row):
        return row["ts"] < median_ts + timedelta(hours=2) * (
            row["sid"] == packets[0]["sid"]
        )

    return list(filter(is_in_first_batch, packets)), [
        row for row in with_heartbeats(packets) if not is_in_first_batch(row)
    ]


def test_cache_mode_writes_all_outputs_after_crash_recovery(spark, folders, tmp_path):
    folder = folders["sample"]
    packets = read_table(folder, "packets")
    first_batch, second_batch = split_batches_with_clock_skew(packets)
    feeder = BatchFeeder(
        spark,
        tmp_path,
        "packets",
        start_cache_mode,
        inspector=stored_inspector(spark, folder),
    )
    feeder.send(first_batch, crash_at="open_tls/versions")
    feeder.send(second_batch)
    expected = list(chains.cache_outputs(packets, folder, tmp_path / "work"))
    assert {row["route"] for row in expected} == {"flow", "dns", "tls", "dpi"}
    assert_same_rows(read_cache_outputs(spark, feeder.output), expected)


def test_streaming_detection_persists_all_flows_and_incidents(spark, folders, tmp_path):
    folder = folders["sample"]
    packets = read_table(folder, "packets")
    lookups = {
        name: load_table(spark, folder, name)
        for name in ("asn_prefixes", "country_prefixes")
    }
    lookups["models"] = load_table(spark, folder, "anomaly_models")
    feeder = BatchFeeder(spark, tmp_path, "packets", start_detection, **lookups)
    for batch in split_batches_with_clock_skew(packets):
        feeder.send(batch)
    assert read_flow_table(spark, f"{feeder.output}/flows").count() == len(
        list(meter(packets))
    )
    expected = list(chains.incidents(packets, folder, tmp_path / "work"))
    assert expected
    assert_same_rows(
        incident_table(spark, f"{feeder.output}/incidents").read(), expected
    )


def test_late_alert_merges_only_adjacent_incidents(spark, tmp_path):
    def make_scored_flows(*minutes):
        flows_df = table(
            spark,
            "flows",
            [
                make_flow(minute, 60 * minute, daddr=str(minute % 2))
                for minute in minutes
            ],
        )
        return flows_df.selectExpr("*", "9D AS score", "0L AS dasn", "'' AS dcountry")

    def process_batch(batch_number, *minutes):
        IncidentTracker(spark, f"{tmp_path}/table", f"{tmp_path}/state").advance(
            make_scored_flows(*minutes), BatchId("s", batch_number)
        )

    process_batch(0, 10, 40, 100, 131)
    with crash_when_moving_to("state/versions"):
        process_batch(1, 5, 70)
    process_batch(1, 5, 70)
    expected_df = group_incidents(make_scored_flows(5, 10, 40, 70, 100, 131))
    assert sorted(row.alerts for row in expected_df.collect()) == [1, 5]
    assert_same_rows(
        incident_table(spark, f"{tmp_path}/table").read().select(expected_df.columns),
        collect_rows(expected_df),
    )


def test_inspect_capture_list_handles_flows_spanning_files(spark, folders, tmp_path):
    def generate_frames(is_reply):
        for proto, port, *payloads in CONVERSATIONS.values():
            addresses = ("10.0.0.1", "10.0.0.2")[:: -1 if is_reply else 1]
            ports = (40000, port)[:: -1 if is_reply else 1]
            yield ethernet_frame(*addresses, proto, payloads[is_reply] or b"", ports)

    files = [
        dict(
            file_id=n,
            sid="north",
            pcap=pcap_file(generate_frames(n), start=1_710_000_000 + 60 * n),
        )
        for n in (0, 1)
    ]
    for file in files:
        (tmp_path / str(file["file_id"])).write_bytes(file["pcap"])
    write_lines(
        tmp_path / "list.txt", "1", "", f"{tmp_path}/0", f"file://{tmp_path}/1", "2"
    )
    id_options = dict(sensor_id="north", file_id=col("file_name").cast("bigint"))
    inspector = stored_inspector(spark, folders["odd"])
    records_df = inspect_capture_list(
        spark, f"{tmp_path}/list.txt", f"{tmp_path}/out", inspector, **id_options
    )

    expected_flows = chains.inspect_captures(files, folders["odd"], tmp_path / "work")
    assert_same_rows(
        records_df,
        [{name: row[name] for name in records_df.columns} for row in expected_flows],
    )

    run = CaptureRun(
        read_capture_list(spark, f"{tmp_path}/list.txt", **id_options),
        f"{tmp_path}/out",
    )
    assert [(row.file_name, row.fault) for row in run.faults().collect()] == [
        ("2", "missing")
    ]
    for route, schema in (("dns", DNS_CACHE_SCHEMA), ("tls", CERTIFICATE_CACHE_SCHEMA)):
        cache_df = read_hourly_json(
            spark, f"{run.inspection_folder(inspector)}/{route}", schema
        )
        assert (
            cache_df.count()
            == sum(
                row["route"] == route
                for row in chains.hourly_cache_records(expected_flows)
            )
            > 0
        )
