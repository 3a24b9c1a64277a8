"""Test the protocol decoders against byte-by-byte reference decoders on sample, hand-built and corrupted payloads."""

import random
from collections import Counter, defaultdict

import pytest

from flowloom.operators.protocols import dns, industrial, mail, ssh
from flowloom.queries import decoding
from flowloom.queries.inspection_sql import LABELS
from tests import messages
from tests.brute_force import wire
from tests.messages import CONVERSATIONS
from tests.odd_tables import corrupt_bytes
from tests.support import (
    assert_same_rows,
    make_payload,
    read_table,
    collect_rows,
    run_sql,
    table,
)


@pytest.fixture(scope="module")
def labelled(folders):
    """Return payload rows grouped by dataset and application label."""
    payloads_by_label = defaultdict(list)
    for dataset, folder in folders.items():
        labels = {row["flow_id"]: row["app_label"] for row in run_sql(LABELS, folder)}
        for row in read_table(folder, "payloads"):
            payloads_by_label[dataset, labels[row["flow_id"]]].append(row)
    return payloads_by_label


def run_reference_decoder(decoder, payloads):
    rows = [row for flow in payloads for row in decoder(flow)]
    if decoder is wire.tls_fingerprints:
        ja3_counts = Counter(row["ja3"] for row in rows)
        return [
            row | {"client_flows": row["ja3"] and ja3_counts[row["ja3"]]}
            for row in rows
        ]
    return rows


def decode_sample(spark, decoder, protocol, **options):
    return collect_rows(
        decoder(
            table(spark, "payloads", [make_payload(1, *CONVERSATIONS[protocol][2:])]),
            **options
        )
    )


def test_decodes_dns_record_values(spark):
    answers = [
        row
        for row in decode_sample(spark, dns.decode_records, "DNS")
        if row["rr_section"]
    ]
    expected_values = [
        "198.18.0.255",
        "2001:db8::1:0:0:1",
        "cdn.Plant.example",
        "",
        "a\xffb",
        "sip.example",
        "ns.example",
    ]
    assert [row["rr_value"] for row in answers] == expected_values + [None] * 8
    assert {(row["rr_name"], row["ttl"], row["dns_id"]) for row in answers} == {
        ("Www.Plant.example", 2**32 - 1, 65534)
    }


def test_dns_decoding_stops_at_compression_pointer_loop(spark):
    message = messages.dns_message("a", (1, bytes(4)), (5, b"\xc0\x2f"), (1, bytes(4)))
    assert message[0x2F:0x31] == b"\xc0\x2f"
    assert [
        row.rr_type
        for row in dns.decode_records(
            table(spark, "payloads", [make_payload(1, message)])
        ).collect()
    ] == [1, 1]


def test_ssh_negotiation_follows_client_preference(spark):
    (row,) = decode_sample(spark, ssh.decode_openings, "SSH")
    assert (row["server_banner"], row["kex"], row["cipher"], row["mac"]) == (
        "SSH-1.99-Server",
        "k2",
        "c2",
        None,
    )
    assert (row["host_key"], row["server_algorithms"]) == ("ab", "k3,k2;c9;m9;zlib")


def test_validates_dnp3_checksums(spark):
    assert wire.dnp3_crc(b"123456789") == (0xEA82).to_bytes(2, "little")
    frames = [
        (row["function_code"], row["crc_ok"])
        for row in decode_sample(spark, industrial.decode_dnp3, "DNP3")
    ]
    assert frames == [(1, True), (None, True), (None, False), (129, True)]


def test_decodes_mail_envelopes_and_omits_excluded_headers(spark):
    first, second, last = decode_sample(
        spark, mail.mail_messages, "SMTP", excluded_headers=["subj"]
    )
    assert (first["sender"], first["declared_size"], first["subject"]) == (
        "a@a.example",
        12,
        "réport: one\t two",
    )
    assert first["headers"] == [
        {"header_name": "DKIM-Signature", "header_value": "v=1;\tb=x"}
    ]
    assert second["recipients"] == ["b@b.example", "c@c.example"]
    assert (
        last["sender"],
        last["recipients"],
        last["subject"],
        last["is_complete"],
    ) == ("", [], None, False)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_modbus_write_audit_matches_reference(spark, folders, labelled, tables):
    endpoints_by_flow = {
        row["flow_id"]: (row["sid"], row["saddr"], row["daddr"])
        for row in read_table(folders[tables], "flows")
    }
    writes = defaultdict(list)
    for flow in labelled[tables, industrial.MODBUS_LABEL]:
        transactions = defaultdict(lambda: ([], []))
        for message in wire.decode_modbus(flow):
            key = (
                message["transaction_no"],
                message["unit_no"],
                message["function_code"],
            )
            transactions[key][message["direction"]].append(message["is_exception"])
        for (_, unit_no, function_code), (requests, replies) in transactions.items():
            for request_is_exception, reply_is_exception in zip(
                requests, replies + [None] * len(requests)
            ):
                if function_code in (5, 6, 15, 16) and not request_is_exception:
                    writes[
                        (*endpoints_by_flow.get(flow["flow_id"], ("", "", "")), unit_no)
                    ].append((flow["ts"], reply_is_exception))
    expected = []
    for key, outcomes in writes.items():
        timestamps, replies = zip(*outcomes)
        counts = dict(
            writes=len(replies),
            confirmed=replies.count(False),
            refused=replies.count(True),
            unanswered=replies.count(None),
        )
        expected.append(
            dict(
                zip(["sid", "saddr", "daddr", "unit_no"], key),
                **counts,
                first_write=min(timestamps),
                last_write=max(timestamps)
            )
        )
    assert expected or tables == "empty"
    assert_same_rows(decoding.audit_modbus_writes(spark, folders[tables]), expected)
