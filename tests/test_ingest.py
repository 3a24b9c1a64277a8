"""Tests that ingestion stores every valid line exactly once, even after failures."""

import os
from datetime import date, datetime

import pytest

from flowloom.operators.flow_json import (
    get_accepted_flows,
    format_flow_lines,
    parse_flow_lines,
    get_rejected_lines,
)
from flowloom.plans.export import export_flows
from flowloom.plans.ingest import BadLineError, FlowLoader, consume_spool, ingest_files
from flowloom.schemas import FLOW_RECORD_FIELDS
from flowloom.sources.spool import spool_pattern
from flowloom.sources.storage import Storage, make_archiver
from flowloom.sources.tables import load_table, read_flow_table
from flowloom.streaming.runner import Pace
from flowloom.streaming.spooling import start_ingest
from tests.messages import MISSING, flow_line
from tests.support import (
    assert_same_rows,
    crash_when_moving_to,
    make_flow,
    collect_rows,
    table,
    list_visible_files,
    write_lines,
)


def parse(spark, lines):
    return parse_flow_lines(
        table(
            spark, "flow_lines", [dict(sid="north", json_line=line) for line in lines]
        )
    )


def test_normalizes_flow_fields(spark):
    cases = [
        (
            dict(flowStartMilliseconds="2024-03-10 02:30:01.123999"),
            "stime",
            datetime(2024, 3, 10, 2, 30, 1, 123000),
        ),
        (
            dict(flowEndMilliseconds="1969-12-31 23:59:59.9999"),
            "ltime",
            datetime(1969, 12, 31, 23, 59, 59, 999000),
        ),
        (dict(sourceIPv4Address="", sourceIPv6Address="::1"), "saddr", "::1"),
        (
            dict(sourceIPv4Address="0.0.0.0", sourceIPv6Address="::1"),
            "saddr",
            "0.0.0.0",
        ),
        (dict(sourceIPv4Address="1.5", sourceIPv6Address=MISSING), "saddr", "1.5"),
        (dict(destinationTransportPort=70000), "dport", 70000),
        (dict(flowEndReason=5), "reason", ""),
        (dict(flowEndReason="true"), "reason", "true"),
        (
            dict(
                firstEightNonEmptyPacketDirections=12,
                other={"firstEightNonEmptyPacketDirections": "12"},
            ),
            "spd",
            "",
        ),
        (dict(ndpiL7Protocol="Unknown", ndpiL7SubProtocol="DNS"), "applabel", "dns"),
        (dict(ndpiL7Protocol="", ndpiL7SubProtocol="Unknown"), "applabel", ""),
        (
            dict(ndpiL7Protocol="unknown", ndpiL7SubProtocol="ÖL"),
            "applabel",
            "unknown.öl",
        ),
        (dict(ndpiL7SubProtocol="Unknown"), "applabel", "tls.unknown"),
        (dict(ndpiL7SubProtocol=MISSING), "applabel", "tls."),
    ]
    flows = collect_rows(
        get_accepted_flows(
            parse(spark, [flow_line(**overrides) for overrides, *_ in cases])
        )
    )
    assert [row[column] for row, (_, column, _) in zip(flows, cases)] == [
        expected for *_, expected in cases
    ]


def test_reports_rejection_reasons_for_invalid_lines(spark):
    # These lines are deliberately malformed or have the wrong field types.
    cases = {
        "": ("bad_json", []),
        flow_line()[:-1]: ("bad_json", []),
        flow_line()[43:]: ("bad_json", []),
        flow_line(other=float("nan")): ("bad_json", []),
        f"[{flow_line()}]": ("no_flow", []),
        '{"flows":"text"}': ("no_flow", []),
        flow_line(vlanId="5", dataByteCount=5.0): (
            "bad_field",
            ["dataByteCount", "vlanId"],
        ),
        flow_line(sourceIPv4Address="", sourceIPv6Address=MISSING): (
            "bad_field",
            ["sourceIPv6Address"],
        ),
    }
    assert {
        row.json_line: (row.fault, row.bad_keys)
        for row in get_rejected_lines(parse(spark, cases)).collect()
    } == cases


def test_parse_and_format_round_trip_except_for_label_case(spark):
    formatted_line = (
        format_flow_lines(get_accepted_flows(parse(spark, [flow_line()])))
        .first()
        .json_line
    )
    assert formatted_line == flow_line(
        ndpiL7Protocol="tls", ndpiL7SubProtocol="example"
    )


def test_exported_flows_are_ingested_unchanged_with_tags_and_scores(
    spark, folders, tmp_path
):
    flows = load_table(spark, folders["odd"], "flows").filter("applabel != '.a'")
    export_flows(flows, f"{tmp_path}/spool")
    lookups = [
        load_table(spark, folders["odd"], name)
        for name in ("asn_prefixes", "country_prefixes", "anomaly_models")
    ]
    ingest_files(
        spark, spool_pattern(f"{tmp_path}/spool"), f"{tmp_path}/flows", None, *lookups
    )
    stored_df = read_flow_table(spark, f"{tmp_path}/flows")
    assert_same_rows(
        stored_df.select(*FLOW_RECORD_FIELDS),
        collect_rows(flows.select(*FLOW_RECORD_FIELDS)),
    )
    rows = collect_rows(stored_df)
    assert len({row["flow_id"] for row in rows}) == len(rows)
    assert all(
        row["flow_date"] == row["stime"].date()
        and row["ingest_ts"].date() > date(2025, 1, 1)
        for row in rows
    )
    assert {
        (row["model_name"], row["score"] > 0)
        for row in rows
        if row["sid"].lower() == "north"
    } == {
        ("first", True),
        ("", False),
    }
    assert {
        (row["dasn"], row["dcountry"]) for row in rows if row["daddr"] == "198.18.0.128"
    } == {(64600, "de")}


@pytest.fixture
def spool(tmp_path):
    """Create a spool with three valid flows in identically named files from two sensors, plus a non-flow file."""
    late_line = flow_line(flowStartMilliseconds="2020-01-01 00:00:00")
    write_lines(
        tmp_path / "spool/north/flow.1.json",
        flow_line() + "\r",
        "",
        flow_line(),
        flow_line(sourceIPv4Address=""),
    )
    write_lines(tmp_path / "spool/south 2/flow.1.json", late_line)
    write_lines(tmp_path / "spool/north/stats.json", flow_line())
    return spool_pattern(f"{tmp_path}/spool")


def assert_spool_is_stored_once(spark, tmp_path):
    assert sorted(
        row.sid for row in read_flow_table(spark, f"{tmp_path}/flows").collect()
    ) == [
        "north",
        "north",
        "south 2",
    ]
    (rejected,) = spark.read.parquet(f"{tmp_path}/flows_quarantine").collect()
    assert (rejected.sid, rejected.file_name, rejected.fault, rejected.json_line) == (
        "north",
        "flow.1.json",
        "bad_json",
        "",
    )


def assert_spool_is_archived(tmp_path):
    assert list_visible_files(tmp_path / "spool") == ["north/stats.json"]
    assert list_visible_files(tmp_path / "archive") == [
        "north/flow.1.json",
        "south 2/flow.1.json",
    ]


def test_named_batch_ingestion_is_idempotent(spark, tmp_path, spool):
    for _ in range(2):
        file_stats = ingest_files(
            spark, spool, f"{tmp_path}/flows", batch="monday"
        ).drop("file_path")
    assert sorted(map(tuple, file_stats.collect())) == [
        ("north", "flow.1.json", 4, 2, 1, 1),
        ("south 2", "flow.1.json", 1, 1, 0, 0),
    ]
    assert_spool_is_stored_once(spark, tmp_path)


def test_fail_mode_stores_nothing(spark, tmp_path, spool):
    with pytest.raises(BadLineError, match="bad_json .* flow.1.json of sensor given"):
        ingest_files(spark, spool, f"{tmp_path}/flows", "given", on_error="fail")
    assert read_flow_table(spark, f"{tmp_path}/flows").count() == 0


@pytest.mark.parametrize(
    "target, after", [("flows/_batches", 0), ("flow_date=", 1), ("/archive/", 1)]
)
def test_consume_spool_resumes_after_crash(spark, tmp_path, spool, target, after):
    def consume():
        return consume_spool(
            spark,
            spool,
            FlowLoader(spark, f"{tmp_path}/flows"),
            make_archiver(spark, f"{tmp_path}/archive"),
        )

    with crash_when_moving_to(target, after):
        consume()
    assert consume().count() == 2
    assert consume().count() == 0
    assert_spool_is_stored_once(spark, tmp_path)
    assert_spool_is_archived(tmp_path)


def test_spool_owned_by_current_run_can_be_deleted_instead_of_archived(spark, tmp_path):
    storage = Storage(spark)
    owned_spool = storage.new_folder(f"{tmp_path}/spools", "spool")
    export_flows(
        table(spark, "flows", [make_flow(1), make_flow(2, sid="south")]), owned_spool
    )
    consume_spool(
        spark,
        spool_pattern(owned_spool),
        FlowLoader(spark, f"{tmp_path}/flows"),
        storage,
        files_per_batch=1,
    )
    assert len(list_visible_files(tmp_path / "flows_ledger/_journal")) == 1
    assert list_visible_files(tmp_path / "spools") == []
    assert read_flow_table(spark, f"{tmp_path}/flows").count() == 2


@pytest.mark.parametrize("target", ["flow_date=", "/archive/"])
def test_streaming_ingest_resumes_after_crash(spark, tmp_path, spool, target):
    def run_stream():
        paths = dict(
            table=f"{tmp_path}/flows",
            checkpoint=f"{tmp_path}/checkpoint",
            archive=f"{tmp_path}/archive",
        )
        start_ingest(spark, spool, pace=Pace(interval=None), **paths).awaitTermination()

    with crash_when_moving_to(target, after=1):
        run_stream()
    run_stream()
    assert_spool_is_stored_once(spark, tmp_path)
    assert_spool_is_archived(tmp_path)


def test_deleting_unowned_spool_fails_before_writing_rows(spark, tmp_path, spool):
    with pytest.raises(PermissionError):
        consume_spool(
            spark, spool, FlowLoader(spark, f"{tmp_path}/flows"), Storage(spark)
        )
    assert not (tmp_path / "flows").exists()


def test_streaming_ingest_handles_old_files_reused_names_and_empty_files(
    spark, tmp_path, spool
):
    def run_stream():
        paths = dict(
            table=f"{tmp_path}/flows",
            checkpoint=f"{tmp_path}/checkpoint",
            archive=f"{tmp_path}/archive",
        )
        start_ingest(spark, spool, pace=Pace(interval=None), **paths).awaitTermination()

    run_stream()
    for name, lines in {
        "flow.1.json": [flow_line()],
        "flow.old.json": [flow_line()],
        "flow.a %+.json": [],
    }.items():
        write_lines(tmp_path / "spool/north" / name, *lines)
    os.utime(tmp_path / "spool/north/flow.old.json", (1, 1))
    run_stream()
    assert read_flow_table(spark, f"{tmp_path}/flows").count() == 5
    assert (
        list_visible_files(tmp_path / "spool") == ["north/stats.json"]
        and len(list_visible_files(tmp_path / "archive")) == 5
    )
    ledger = (
        spark.read.parquet(f"{tmp_path}/flows_ledger")
        .filter("sid = 'north'")
        .select("file_name", "line_count")
    )
    expected = [
        ("flow.1.json", 1),
        ("flow.1.json", 4),
        ("flow.a %+.json", 0),
        ("flow.old.json", 1),
    ]
    assert sorted(ledger.collect()) == expected


def test_old_files_are_ingested_once_without_archiving(spark, tmp_path, spool):
    for name in ("flow.old.json", "flow.older.json"):
        write_lines(tmp_path / "spool/north" / name, flow_line())
        os.utime(tmp_path / "spool/north" / name, (1, 1))
        start_ingest(
            spark, spool, f"{tmp_path}/flows", f"{tmp_path}/checkpoint", pace=Pace(None)
        ).awaitTermination()
    assert read_flow_table(spark, f"{tmp_path}/flows").count() == 5
