"""Security audits built on payload inspection and certificate sightings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    exists,
    expr,
    row_number,
)

from flowloom.functions.patterns import to_sql_literal
from flowloom.operators.caches import CERTIFICATE_KEYS, identified_certificates
from flowloom.operators.fields import Inspector
from flowloom.operators.labels import label_payloads
from flowloom.operators.protocols.industrial import decode_modbus
from flowloom.operators.scaling import LookupTable
from flowloom.sources.rules import LabelRule
from flowloom.sources.tables import materialize

# Modbus write function codes: single coil, single register, multiple coils and multiple registers.
MODBUS_WRITES = (5, 6, 15, 16)

# Extracted elements that always contain a credential. A POP3 command contains one only if it is PASS.
CREDENTIAL_ELEMENTS = ("http_authorization", "ftp_password", "imap_login")
POP3_COMMAND = "pop_command"


def _with_endpoints(df: DataFrame, flows: DataFrame) -> DataFrame:
    endpoint_columns = ["sid", "saddr", "daddr"]
    return df.join(
        flows.select("flow_id", *endpoint_columns), "flow_id", "left"
    ).fillna("", endpoint_columns)


def modbus_write_audit(modbus_payloads: DataFrame, flows: DataFrame) -> DataFrame:
    """Summarize Modbus write requests and their outcomes per client, controller and unit.

    Within a flow, the n-th response is matched to the n-th request with the same transaction, unit and function.
    """
    transaction_keys = ["flow_id", "ts", "unit_no", "transaction_no", "function_code"]
    messages = decode_modbus(modbus_payloads, keep=("ts",)).filter(
        col("function_code").isin(*MODBUS_WRITES)
    )
    sequence_no = row_number().over(
        Window.partitionBy(*transaction_keys, "direction").orderBy("message_no")
    )
    # The window, aggregation and join reuse one shuffle on flow_id; payload size bounds the messages per flow.
    writes = (
        messages.repartition("flow_id")
        .withColumn("nth", sequence_no)
        .groupBy(*transaction_keys, "nth")
        .agg(
            expr("max(direction = 0 AND NOT is_exception) AS is_write"),
            expr("max(IF(direction = 1, is_exception, NULL)) AS is_refused"),
        )
        .filter("is_write")
    )
    return (
        _with_endpoints(writes, flows)
        .groupBy("sid", "saddr", "daddr", "unit_no")
        .agg(
            count("*").alias("writes"),
            expr("count_if(NOT is_refused) AS confirmed"),
            expr("count_if(is_refused) AS refused"),
            expr("count_if(is_refused IS NULL) AS unanswered"),
            F.min("ts").alias("first_write"),
            F.max("ts").alias("last_write"),
        )
    )


def certificate_audit(sightings: DataFrame, flows: DataFrame) -> DataFrame:
    """Find certificates that are self-issued or were presented outside their validity period, with host counts."""
    certificates = identified_certificates(sightings)
    flagged_certificates = LookupTable.of(
        certificates.distinct()
        .groupBy(*CERTIFICATE_KEYS)
        .agg(
            count("*").alias("sightings"),
            expr("count_if(ts > not_after) AS expired"),
            expr("count_if(ts < not_before) AS premature"),
            expr("count_if(subject = issuer) > 0 AS self_issued"),
            F.max("ts").alias("last_seen"),
        )
        .filter("self_issued OR expired > 0 OR premature > 0")
    )
    host_counts = (
        flagged_certificates.join_to(certificates, CERTIFICATE_KEYS, "left_semi")
        .select(*CERTIFICATE_KEYS, "flow_id")
        .distinct()
        .join(flows, "flow_id")
        .groupBy(*CERTIFICATE_KEYS)
        .agg(
            count_distinct("daddr").alias("server_count"),
            count_distinct("saddr").alias("client_count"),
        )
    )
    count_columns = ["server_count", "client_count"]
    audited = flagged_certificates.rows.join(
        host_counts, CERTIFICATE_KEYS, "left"
    ).fillna(0, count_columns)
    return audited.select(
        *CERTIFICATE_KEYS,
        "sightings",
        "expired",
        "premature",
        "self_issued",
        *count_columns,
        "last_seen",
    )


def find_credential_exposure(
    payloads: DataFrame, flows: DataFrame, inspector: Inspector
) -> DataFrame:
    """Find servers that received cleartext credentials. Credential values never leave the task that detects them."""
    app_labels = {
        rule.app_label
        for rule in inspector.field_rules
        if rule.elem_name in (*CREDENTIAL_ELEMENTS, POP3_COMMAND)
    }
    has_credential = exists(
        "extracted",
        lambda field: field["elem_name"].isin(*CREDENTIAL_ELEMENTS)
        | (
            (field["elem_name"] == POP3_COMMAND)
            & field["field_value"].rlike(r"(?i)\APASS ")
        ),
    )
    exposures = (
        inspector.inspect(payloads, sorted(app_labels))
        .filter(has_credential)
        .select("flow_id", "ts", "app_label")
    )
    return (
        _with_endpoints(exposures, flows)
        .groupBy("sid", "daddr", "app_label")
        .agg(
            count("*").alias("exposed_flows"),
            expr("count(DISTINCT nullif(saddr, '')) AS client_count"),
            F.max("ts").alias("last_seen"),
        )
    )


def find_nonstandard_port_services(
    payloads: DataFrame, rules: Sequence[LabelRule]
) -> DataFrame:
    """Count flows using none of their application's standard ports, by application, protocol and destination port."""
    port_rules = [rule for rule in rules if not rule.is_signature]

    def match_port(rule: LabelRule, port_column: str) -> str:
        return f"{port_column} IN ({', '.join(map(str, sorted(rule.ports)))})"

    standard_port_condition = " OR ".join(
        f"(rule_no = {rule.rule_no} AND ({match_port(rule, 'sport')} OR {match_port(rule, 'dport')}))"
        for rule in port_rules
    )
    port_owner_exprs = ", ".join(
        f"IF({match_port(rule, 'dport')}, {to_sql_literal(rule.rule_name)}, NULL)"
        for rule in port_rules
    )
    services = materialize(
        label_payloads(payloads, rules)
        .filter("stage IN ('port', 'scan')")
        .groupBy(
            "app_label",
            "proto",
            "dport",
            expr(standard_port_condition or "false").alias("on_port"),
        )
        .agg(
            count("*").alias("flow_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
    # At most one row per rule, so this is safe to broadcast.
    label_totals = broadcast(
        services.groupBy("app_label").agg(F.sum("flow_count").alias("label_flows"))
    )
    return (
        services.filter("NOT on_port")
        .join(label_totals, "app_label")
        .selectExpr(
            "app_label",
            "proto",
            "dport",
            "flow_count",
            "flow_count / label_flows AS label_share",
            f"coalesce({port_owner_exprs or to_sql_literal(None)}) AS port_owner",
            "first_seen",
            "last_seen",
        )
    )
