"""End-to-end reference pipelines from packets to inspection results and incidents, in plain Python and DuckDB."""

import json
from collections import defaultdict
from datetime import datetime, timedelta

from flowloom.queries import anomalies_sql, inspection_sql, records_sql
from tests.brute_force import wire
from tests.brute_force.packets import meter, read_capture, split_into_flows
from tests.support import read_table, run_sql, write_table

_LOOKUP_TABLES = (
    "label_rules",
    "field_rules",
    "anomaly_models",
    "asn_prefixes",
    "country_prefixes",
)


def _truncate_to_millis(timestamp):
    return timestamp - timedelta(microseconds=timestamp.microsecond % 1000)


def _select_columns(rows, *columns):
    return [{column: row[column] for column in columns} for row in rows]


def inspect(packets, folder, work_dir):
    """Meter and inspect packets using the rules in ``folder``; write flow, payload and lookup tables to ``work_dir``."""
    payloads_by_flow = {}
    for flow_packets, _ in split_into_flows(packets):
        chunks = [
            [
                packet["payload"] or b""
                for packet in flow_packets
                if packet["direction"] == side
            ]
            for side in (0, 1)
        ]
        payloads_by_flow[flow_packets[0]["packet_id"]] = [
            b"".join(side_chunks)[:2048] for side_chunks in chunks
        ]

    flows = sorted(meter(packets, live=True), key=lambda flow: flow["first_packet_id"])
    for flow_id, flow in enumerate(flows):
        flow["spayload"], flow["dpayload"] = payloads_by_flow[flow["first_packet_id"]]
        truncated_times = {
            name: _truncate_to_millis(flow[name]) for name in ("stime", "ltime")
        }
        flow.update(
            truncated_times,
            flow_id=flow_id,
            ts=flow["stime"],
            applabel="",
            extracted=[],
        )
    for name in ("flows", "payloads", *_LOOKUP_TABLES):
        write_table(
            f"{work_dir}/{name}.parquet",
            name,
            read_table(folder, name) if name in _LOOKUP_TABLES else flows,
        )

    for row in sorted(
        run_sql(inspection_sql.EXTRACTED_VALUES, work_dir), key=lambda row: row["pos"]
    ):
        flows[row["flow_id"]]["extracted"] += _select_columns(
            [row], "elem_name", "field_value"
        )
    for row in run_sql(inspection_sql.LABELS, work_dir):
        flow, label = flows[row["flow_id"]], row["app_label"]
        records = wire.decode_dns_records(flow) if label == 53 else []
        answers = [
            record
            for record in records
            if record["is_response"] and record["rr_value"] is not None
        ]
        certificates = wire.decode_tls_certificates(flow) if label == 443 else []
        flow.update(
            app_label=label,
            dns_answers=_select_columns(answers, "rr_name", "rr_type", "rr_value"),
            server_name=(
                next(iter(wire.decode_tls_handshakes(flow)))["server_name"]
                if label == 443
                else None
            ),
            certificates=_select_columns(
                certificates, "cert_sha1", "issuer", "serial_no"
            ),
        )
    return flows


def inspect_captures(files, folder, work_dir):
    """Run :func:`inspect` on capture file rows, preserving each flow's untruncated start time."""
    packets = [
        row | {"packet_id": (row["file_id"], row["frame_no"])}
        for file in files
        for row in read_capture(file)
    ]
    flows = inspect(packets, folder, work_dir)
    for flow in flows:
        (flow["file_id"], flow["frame_no"]), flow["stime"] = (
            flow["first_packet_id"],
            flow["ts"],
        )
    return flows


def hourly_cache_records(flows):
    """Aggregate the DNS answers and TLS certificates of inspected flows into hourly records."""
    timestamps_by_key = defaultdict(list)
    for flow in flows:
        dns_keys = [
            ("dns", rr["rr_name"].lower(), str(rr["rr_type"]), rr["rr_value"])
            for rr in flow["dns_answers"]
        ]
        for key in dns_keys + [
            ("tls", cert["issuer"], cert["serial_no"]) for cert in flow["certificates"]
        ]:
            if None not in key:
                timestamps_by_key[
                    flow["sid"], flow["stime"].strftime("%F %H"), *key
                ].append(flow["stime"])
    for (sid, _, route, *content), times in timestamps_by_key.items():
        yield dict(
            route=route,
            sid=sid,
            first_seen=min(times),
            last_seen=max(times),
            hits=len(times),
            content=content,
        )


def cache_outputs(packets, folder, work_dir):
    """Yield the records for the four cache mode outputs: DNS, TLS, flow and DPI."""
    flows = inspect(packets, folder, work_dir)
    yield from hourly_cache_records(flows)
    for row in run_sql(records_sql.CACHE_PROFILE_LINES, work_dir):
        record = json.loads(row["json_line"])["flows"]
        start, end = (
            datetime.fromisoformat(record[f"flow{boundary}Milliseconds"])
            for boundary in ("Start", "End")
        )
        yield dict(
            route="flow",
            sid=row["sid"],
            first_seen=start,
            last_seen=end,
            hits=1,
            content=[row["json_line"]],
        )
    for flow in flows:
        if values := [
            f"{value['elem_name']}={value['field_value']}"
            for value in flow["extracted"]
        ]:
            stats = dict(first_seen=flow["stime"], last_seen=flow["ltime"], hits=1)
            yield dict(route="dpi", sid=flow["sid"], content=values, **stats)


def incidents(packets, folder, work_dir):
    """Yield the incidents detected in the packets' flows, identifying each peak flow by its first packet ID."""
    flows = inspect(packets, folder, work_dir)
    tagged_flows = {
        row["flow_id"]: row
        for row in run_sql(records_sql.tagged_flows_sql("flows"), work_dir)
    }
    for incident in run_sql(anomalies_sql.INCIDENTS, work_dir):
        peak_flow = tagged_flows[incident["peak_flow_id"]]
        details = {
            f"peak_{name}": peak_flow[name] for name in ("daddr", "dasn", "dcountry")
        }
        yield incident | details | {
            "peak_flow_id": flows[peak_flow["flow_id"]]["first_packet_id"]
        }
