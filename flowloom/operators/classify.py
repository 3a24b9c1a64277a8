"""Classify flows by application protocol and service."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    size,
    split,
    substring_index,
    transform,
    when,
)

from flowloom.functions.binary import (
    slice_bytes,
    decode_latin1,
    split_frames,
    read_uint,
)
from flowloom.functions.patterns import to_sql_literal
from flowloom.operators.flow_json import UNKNOWN, build_application_label
from flowloom.operators.labels import (
    IS_TCP_OR_UDP,
    label_payloads,
    either_side_match_sql,
    with_payload_text,
    with_first_match,
)
from flowloom.operators.protocols.dns import DNS_LABEL
from flowloom.operators.protocols.text import HTTP
from flowloom.operators.protocols.tls import TLS_LABEL, client_hello, server_name
from flowloom.operators.scaling import LookupTable, evaluate_once
from flowloom.sources.builtin_rules import builtin_label_rules
from flowloom.sources.rules import AppSignature, LabelRule, load_label_rules

# IP protocols whose name is used as the application protocol.
IP_PROTOCOLS = {
    1: "ICMP",
    2: "IGMP",
    47: "GRE",
    50: "ESP",
    51: "AH",
    58: "ICMPv6",
    89: "OSPF",
    112: "VRRP",
    132: "SCTP",
}

# Domains whose service cannot be derived from the domain name.
SERVICE_DOMAINS = {
    "amazonaws.com": "AWS",
    "cloudfront.net": "AWS",
    "fbcdn.net": "Facebook",
    "googleapis.com": "Google",
    "googlevideo.com": "YouTube",
    "gstatic.com": "Google",
    "icloud.com": "Apple",
    "nflxvideo.net": "Netflix",
    "office365.com": "Microsoft",
    "windowsupdate.com": "Microsoft",
}

# Captures the registered domain label, which precedes a public suffix such as "org" or "co.uk".
_SITE_LABEL = r"([a-z0-9-]+)\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|(?!arpa|local)[a-z][a-z0-9-]*)\z"


def classify_flows(
    payloads: DataFrame,
    rules: Sequence[LabelRule] | None = None,
    services: Mapping[str, str] = SERVICE_DOMAINS,
) -> DataFrame:
    """Add ``l7_protocol``, ``l7_sub_protocol``, ``host_name``, ``evidence`` and the flow table's ``applabel``.

    The protocol is detected from the ``payload``, falling back to the ``port`` and then the
    ``ip_protocol``, for example when a capture missed the handshake. The sub-protocol is the service
    for the host name in a TLS ClientHello, HTTP request or DNS question: the longest domain suffix
    match in ``services``, or else the registered domain label. Both default to ``Unknown``.
    ``applabel`` combines the two names the same way ingest does, so export can split them again.
    """
    if rules is None:
        rules = load_label_rules(builtin_label_rules(payloads.sparkSession))
    candidates = {
        "payload": col("rule_name"),
        "port": coalesce(
            _match_rule_by_port(rules, "dport"), _match_rule_by_port(rules, "sport")
        ),
        "ip_protocol": _coalesce_matches(
            (f"proto = {number}", name) for number, name in IP_PROTOCOLS.items()
        ),
    }
    classified = evaluate_once(
        label_payloads(payloads, rules),
        l7_protocol=coalesce(*candidates.values(), lit(UNKNOWN)),
        host_name=_extract_host_name(
            col("app_label"), TLS_LABEL, HTTP.app_label, DNS_LABEL
        ),
        evidence=coalesce(
            *[
                when(candidate.isNotNull(), source)
                for source, candidate in candidates.items()
            ],
            lit("none"),
        ),
    )
    domains_longest_first = sorted(services, key=len, reverse=True)
    mapped_service = _coalesce_matches(
        (
            f"endswith('.' || host_name, {to_sql_literal('.' + domain)})",
            services[domain],
        )
        for domain in domains_longest_first
    )
    service = coalesce(
        mapped_service,
        initcap(nullif(regexp_extract("host_name", _SITE_LABEL, 1), lit(""))),
    )
    return classified.withColumn(
        "l7_sub_protocol", coalesce(service, lit(UNKNOWN))
    ).select(
        *payloads.columns,
        "l7_protocol",
        "l7_sub_protocol",
        "host_name",
        "evidence",
        _applabel(),
    )


def classify_by_tables(
    payloads: DataFrame, signatures: Sequence[AppSignature], services: DataFrame
) -> DataFrame:
    """Add ``l7_protocol``, ``l7_sub_protocol``, ``host_name`` and ``applabel`` using custom signatures and services.

    The protocol comes from the first signature whose IP protocol, port (on either side) and pattern
    (on either side) all match. The sub-protocol is the ``service_name`` of the longest ``domain`` that
    equals or is a parent of the host name of a ``TLS``, ``HTTP`` or ``DNS`` flow. The lookup uses one
    equi-join per distinct domain label count, so ``services`` can be any size.
    """

    def build_signature_predicate(signature: AppSignature) -> str:
        ports_sql = (
            f"array({', '.join(f'{port}L' for port in sorted(signature.ports or ()))})"
        )
        conditions = [
            (signature.proto, f"proto = {signature.proto}"),
            (signature.ports, f"arrays_overlap(array(sport, dport), {ports_sql})"),
            (signature.pattern, either_side_match_sql(signature.pattern or "")),
        ]
        return (
            " AND ".join(
                condition for value, condition in conditions if value is not None
            )
            or "true"
        )

    matched = with_first_match(
        with_payload_text(payloads),
        (
            (build_signature_predicate(sig), index)
            for index, sig in enumerate(signatures)
        ),
    )
    app_names = lit([*(signature.app_name for signature in signatures), UNKNOWN])
    protocol = app_names[coalesce("verdict", lit(len(signatures)))]
    classified = evaluate_once(
        matched,
        l7_protocol=protocol,
        host_name=_extract_host_name(protocol, "TLS", "HTTP", "DNS"),
    )
    classified = classified.withColumn("l7_sub_protocol", lit(UNKNOWN))
    service_lookup = LookupTable.of(services)
    for (label_count,) in sorted(
        service_lookup.rows.select(size(split("domain", r"\."))).distinct().collect()
    ):
        with_suffix = classified.withColumn(
            "domain", substring_index("host_name", ".", -label_count)
        )
        joined = service_lookup.join_to(with_suffix, ["domain"], "left")
        classified = joined.withColumn(
            "l7_sub_protocol", coalesce("service_name", "l7_sub_protocol")
        ).drop("service_name")
    return classified.select(
        *payloads.columns, "l7_protocol", "l7_sub_protocol", "host_name", _applabel()
    )


def with_applabel(flows: DataFrame, classify: bool) -> DataFrame:
    """Add ``applabel`` to metered flows, using an empty string when classification is disabled."""
    return classify_flows(flows) if classify else flows.withColumn("applabel", lit(""))


def _coalesce_matches(cases: Iterable[tuple[str, str]]) -> Column:
    branches = [
        f"IF({condition}, {to_sql_literal(name)}, NULL)" for condition, name in cases
    ]
    return expr(f"coalesce({', '.join(branches) or to_sql_literal(None)})")


def _match_rule_by_port(rules: Sequence[LabelRule], port_column: str) -> Column:
    def build_port_predicate(rule: LabelRule) -> str:
        transport_predicate = f"proto = {rule.proto}" if rule.proto else IS_TCP_OR_UDP
        return f"{transport_predicate} AND {port_column} IN ({', '.join(map(str, sorted(rule.ports)))})"

    return _coalesce_matches(
        (build_port_predicate(rule), rule.rule_name)
        for rule in rules
        if not rule.is_signature
    )


def _applabel() -> Column:
    return build_application_label(col("l7_protocol"), col("l7_sub_protocol")).alias(
        "applabel"
    )


def _extract_host_name(
    label: Column, tls_label: object, http_label: object, dns_label: object
) -> Column:
    """Extract the requested host name when ``label`` equals the given TLS, HTTP or DNS label."""
    request = col("spayload")
    question = slice_bytes(request, 12, 255)
    qname_labels = split_frames(
        question,
        2,
        lambda remaining: when(
            read_uint(remaining, 0) < 64, read_uint(remaining, 0) + 1
        ),
    )["frames"]
    host_name = (
        when(label == tls_label, server_name(client_hello(request)))
        .when(
            label == http_label,
            regexp_extract(
                decode_latin1(request), r"(?i)\nHost:[ \t]*([\w.-]+)[:\s]", 1
            ),
        )
        .when(
            label == dns_label,
            array_join(
                transform(
                    qname_labels, lambda part: decode_latin1(slice_bytes(part, 1))
                ),
                ".",
            ),
        )
    )
    return lower(regexp_substr(host_name, lit("(?s).*[^.]")))
