"""Tests for rule tables, regex translation, export limits and the application classifier."""

import re

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_extract

from flowloom.functions.patterns import to_java_regex, extract_required_literal
from flowloom.operators.classify import classify_flows
from flowloom.operators.fields import ExportLimits, Inspector
from flowloom.operators.labels import label_payloads
from flowloom.queries import inspection
from flowloom.sources.builtin_rules import builtin_label_rules
from flowloom.sources.rules import load_field_rules, load_label_rules
from flowloom.sources.tables import load_table
from tests import messages
from tests.messages import CONVERSATIONS
from tests.support import make_payload, read_table, table


def label_rules(spark, *rules):
    rows = [
        dict(rule_no=n, rule_name=str(n), rule_kind="regex") | rule
        for n, rule in enumerate(rules)
    ]
    return load_label_rules(table(spark, "label_rules", rows))


def test_label_stage_precedence(spark):
    rules = label_rules(
        spark,
        dict(app_label=1, regex="a"),
        dict(app_label=2, regex="a", ports=[20, None]),
        dict(app_label=3, regex="a|b", proto=6),
        dict(app_label=4, regex="!", rule_kind="signature", proto=17),
    )
    cases = [
        (make_payload(0, b"a!", dport=1), 4, "signature"),
        (make_payload(1, b"a", sport=3, dport=20), 2, "port"),
        (make_payload(2, None, b"b", sport=3, dport=2), 3, "port"),
        (make_payload(3, b"a"), 1, "scan"),
        (make_payload(4, b"b", proto=17, dport=3), 0, "none"),
        (make_payload(5, b"a", proto=1), 0, "none"),
    ]
    labelled_rows = (
        label_payloads(table(spark, "payloads", [case[0] for case in cases]), rules)
        .orderBy("flow_id")
        .collect()
    )
    assert [(row.app_label, row.stage) for row in labelled_rows] == [
        case[1:] for case in cases
    ]


@pytest.mark.parametrize(
    "rules, complaint",
    [
        ([dict(app_label=65536, regex="a")], "outside 1-65535"),
        (
            [dict(app_label=1, regex="a"), dict(app_label=2, regex="b", ports=[1])],
            "port 1 belongs to both",
        ),
        ([dict(app_label=1, regex="(")], "invalid pattern"),
    ],
)
def test_rejects_invalid_rules(spark, rules, complaint):
    with pytest.raises(ValueError, match=complaint):
        label_rules(spark, *rules)


def test_large_rule_set_preserves_precedence(spark):
    rules = label_rules(
        spark, *[dict(app_label=n + 1, regex=f"<{n}>") for n in range(5000)]
    )
    cases = [
        make_payload(0, b"<4999>"),
        make_payload(1, b"<4999><1234>"),
        make_payload(2, b"<7><4321>", sport=4322),
        make_payload(3, b"<"),
    ]
    labelled_df = label_payloads(table(spark, "payloads", cases), rules)
    assert [row.app_label for row in labelled_df.collect()] == [5000, 1235, 4322, 0]


def test_to_java_regex_preserves_perl_semantics(spark):
    cases = [
        (r"[[:digit:][:upper:]]+", "x:A1", "A1"),
        (r"[][&&]+", "a[&]", "[&]"),
        (r"[^]a]+", "]ab[", "b["),
        (r"a.b", "a\x85b", "a\x85b"),
        (r"(?m)^b.$", "a\rbx\nb\r", "b\r"),
        (r"\bword\b", "\xe9word\xe9", "word"),
        (r"\0\01\x2", "\0\1\2", "\0\1\2"),
        (r'{"a{2}"}', '{"aa"}', '{"aa"}'),
        (r"(?P<a_b>.)(?P=a_b)", "abb", "bb"),
        (r"\\b\[x", r"\b[x", r"\b[x"),
    ]
    extract_exprs = [
        regexp_extract(lit(text), to_java_regex(regex), 0) for regex, text, _ in cases
    ]
    matches = spark.range(1).select(*extract_exprs).first()
    assert list(matches) == [expected for *_, expected in cases]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            r"a b B a? b* a+ b{0,2} | (a|b) (?:ab)? (?!a) [a|(] \x61 \| .".split()
        ),
        max_size=4,
    ).map("".join),
    st.text("abB|", max_size=8),
)
def test_required_literal_is_in_every_match(regex, text):
    match = re.search(regex, text)
    assume(match)
    assert extract_required_literal(to_java_regex(regex)) in match[0].lower()


def test_extracts_required_literal_from_header_rule():
    assert (
        extract_required_literal(to_java_regex(r"(?im)^User-Agent:\s*(.*)"))
        == "user-agent:"
    )


@pytest.mark.parametrize(
    "limits, sizes",
    [
        (ExportLimits(), [200] * 5),
        (ExportLimits(65536, 65536), [200] * 5),
        (ExportLimits(300, 700), [201, 300]),
    ],
)
def test_export_limits(spark, limits, sizes):
    field_rules = load_field_rules(
        table(
            spark,
            "field_rules",
            [dict(rule_no=1, app_label=1, elem_name="w", regex="x*", is_string=True)],
        )
    )
    inspector = Inspector(
        label_rules(spark, dict(app_label=1, regex="x")), field_rules, limits
    )
    payload = b" ".join(b"x" * size for size in (201, 400, 200, 200, 200, 1))
    (row,) = inspector.inspect(
        table(spark, "payloads", [make_payload(1, payload)])
    ).collect()
    assert [len(value.field_value) for value in row.extracted] == sizes


@pytest.mark.parametrize("group", ["mobile", "extra"])
def test_http_option_groups_toggle_independently(spark, folders, group):
    fields_df = inspection.http_optional_fields(
        spark, folders["odd"], mobile=group == "mobile", extra=group == "extra"
    )
    assert {row.option_group for row in fields_df.collect()} == {group}


def test_classifier_identifies_protocols_and_services(spark):
    def make_client_hello(host):
        return messages.tls_records(messages.client_hello(host))

    service_suffixes = {"HTTP": ".plant", "DNS": ".plant", "TLS": ".plc"}
    cases = [
        (
            make_payload(0, sent, received, proto=proto),
            name,
            "payload",
            name.lower() + service_suffixes.get(name, ".unknown"),
        )
        for name, (proto, _, sent, received) in CONVERSATIONS.items()
    ] + [
        (
            make_payload(0, make_client_hello(b"r1.GoogleVideo.com.")),
            "TLS",
            "payload",
            "tls.youtube",
        ),
        (
            make_payload(0, make_client_hello(b"www.shop.co.uk")),
            "TLS",
            "payload",
            "tls.shop",
        ),
        (
            make_payload(0, make_client_hello(b"192.0.2.1")),
            "TLS",
            "payload",
            "tls.unknown",
        ),
        (make_payload(0, b"\x17\3\3\0\1x", dport=443), "TLS", "port", "tls.unknown"),
        (
            make_payload(0, None, proto=1, dport=80),
            "ICMP",
            "ip_protocol",
            "icmp.unknown",
        ),
        (make_payload(0, b"noise", proto=17, dport=22), "Unknown", "none", ""),
    ]
    payloads_df = table(
        spark, "payloads", [case[0] | {"flow_id": n} for n, case in enumerate(cases)]
    )
    classified_rows = classify_flows(payloads_df).collect()
    assert [
        (row.l7_protocol, row.evidence, row.applabel) for row in classified_rows
    ] == [case[1:] for case in cases]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_signature_and_service_domain_lookups_match_brute_force(spark, folders, tables):
    flows, signatures, domains = (
        read_table(folders[tables], name)
        for name in ("payloads", "app_signatures", "service_domains")
    )

    def signature_matches(signature, flow):
        proto, ports, regex = (signature[name] for name in ("proto", "ports", "regex"))
        payloads = filter(None, [flow["spayload"], flow["dpayload"]])
        return (
            proto in (None, flow["proto"])
            and (ports is None or {flow["sport"], flow["dport"]} & set(ports))
            and (
                regex is None
                or any(
                    re.search(regex.encode("latin-1"), payload) for payload in payloads
                )
            )
        )

    rows_by_flow_id = {
        row.flow_id: row
        for row in inspection.classify_by_signatures(spark, folders[tables]).collect()
    }
    assert len(rows_by_flow_id) == len(flows)
    assert (
        any(row.l7_sub_protocol != "Unknown" for row in rows_by_flow_id.values())
        or tables == "empty"
    )
    for flow in flows:
        row = rows_by_flow_id[flow["flow_id"]]
        protocols = sorted(
            (sig["signature_no"], sig["app_name"])
            for sig in signatures
            if signature_matches(sig, flow)
        )
        matching_domains = (
            [
                entry
                for entry in domains
                if f".{row.host_name}".endswith("." + entry["domain"])
            ]
            if row.host_name
            else []
        )
        services = sorted(
            (-len(entry["domain"]), entry["service_name"]) for entry in matching_domains
        )
        expected = [
            matches[0][1] if matches else "Unknown" for matches in (protocols, services)
        ]
        assert [row.l7_protocol, row.l7_sub_protocol] == expected


def test_builtin_rules_agree_with_sample_rules(spark, folders):
    payloads_df = load_table(spark, folders["sample"], "payloads")
    builtin_labels = dict(
        label_payloads(payloads_df, load_label_rules(builtin_label_rules(spark)))
        .select("flow_id", "app_label")
        .collect()
    )
    expected_rows = (
        inspection.label_flows(spark, folders["sample"])
        .filter("stage IN ('port', 'scan')")
        .collect()
    )
    assert sum(
        builtin_labels[row.flow_id] == row.app_label for row in expected_rows
    ) > 0.98 * len(expected_rows)
