"""Explicit schemas for every table the library reads or writes. Schemas are never inferred.

In flow columns, the prefix ``s`` denotes the initiator and ``d`` the responder.
"""

from __future__ import annotations

from collections.abc import Mapping


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to data types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


# Fields of a bidirectional flow record, as reported by a flow meter.
FLOW_RECORD_FIELDS = {
    "sid": "string",
    "stime": "timestamp",
    "ltime": "timestamp",
    "vlan": "bigint",
    "proto": "bigint",
    "saddr": "string",
    "sport": "bigint",
    "daddr": "string",
    "dport": "bigint",
    "sutcp": "string",
    "dutcp": "string",
    "sitcp": "string",
    "ditcp": "string",
    "sdata": "bigint",
    "ddata": "bigint",
    "sbytes": "bigint",
    "dbytes": "bigint",
    "spkts": "bigint",
    "dpkts": "bigint",
    "sentropy": "bigint",
    "dentropy": "bigint",
    "siat": "bigint",
    "diat": "bigint",
    "spd": "string",
    "reason": "string",
    "applabel": "string",
}

# ASN, organization and country of both endpoints.
ENDPOINT_TAG_FIELDS = {
    "sasn": "bigint",
    "sasnorg": "string",
    "scountry": "string",
    "dasn": "bigint",
    "dasnorg": "string",
    "dcountry": "string",
}

# The table that ingestion appends to, partitioned by flow_date.
FLOW_TABLE_FIELDS = {
    "flow_id": "bigint",
    **FLOW_RECORD_FIELDS,
    **ENDPOINT_TAG_FIELDS,
    "model_name": "string",
    "score": "double",
    "ingest_ts": "timestamp",
    "is_attack": "boolean",
    "flow_date": "date",
}

# Fields of an IP packet; ``saddr`` and ``sport`` identify its sender.
PACKET_FIELDS = {
    "sid": "string",
    "ts": "timestamp",
    "vlan": "bigint",
    "proto": "bigint",
    "saddr": "string",
    "sport": "bigint",
    "daddr": "string",
    "dport": "bigint",
    "ip_bytes": "bigint",
    "tcp_flags": "int",
    "payload": "binary",
}

ANOMALY_MODEL_FIELDS = {
    "sid": "string",
    "model_name": "string",
    "means": "array<double>",
    "stds": "array<double>",
    "weights": "array<array<double>>",
    "bias": "array<double>",
    "memory_rows": "array<array<double>>",
}

# Schemas of the input tables in a data directory, keyed by table name.
TABLE_SCHEMAS = {
    "flow_lines": "line_id bigint, sid string, file_name string, json_line string",
    "flows": f"flow_id bigint, {to_ddl(FLOW_RECORD_FIELDS)}, ingest_ts timestamp, is_attack boolean",
    "packets": f"packet_id bigint, {to_ddl(PACKET_FIELDS)}",
    "capture_files": "file_id bigint, sid string, file_name string, pcap binary",
    "payloads": (
        "flow_id bigint, ts timestamp, proto bigint, sport bigint, dport bigint, spayload binary, dpayload binary"
    ),
    "dns_sightings": (
        "flow_id bigint, ts timestamp, rr_name string, rr_type int, rr_value string, ttl bigint, "
        "is_response boolean, authoritative boolean, rcode int, rr_section int, dns_id int"
    ),
    "cert_sightings": (
        "flow_id bigint, ts timestamp, issuer string, subject string, serial_no string, "
        "not_before timestamp, not_after timestamp"
    ),
    "asn_prefixes": "network string, asn bigint, org string",
    "country_prefixes": "network string, iso_code string",
    "label_rules": (
        "rule_no bigint, app_label int, rule_name string, rule_kind string, regex string, "
        "ports array<int>, proto int, is_active boolean"
    ),
    "field_rules": (
        "rule_no bigint, app_label int, elem_name string, regex string, is_string boolean, "
        "is_active boolean, option_group string"
    ),
    "anomaly_models": to_ddl(ANOMALY_MODEL_FIELDS),
    "app_signatures": "signature_no bigint, app_name string, proto int, ports array<int>, regex string",
    "service_domains": "domain string, service_name string",
}
