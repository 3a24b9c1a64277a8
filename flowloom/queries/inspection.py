"""Queries that label stored payloads and extract field values using the rule tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.functions.entropy import byte_entropy
from flowloom.operators import audits
from flowloom.operators.classify import classify_by_tables
from flowloom.operators.fields import ExportLimits, Inspector, explode_extracted_values
from flowloom.operators.labels import label_payloads, find_signature_hits
from flowloom.operators.protocols import text
from flowloom.sources.rules import (
    LabelRule,
    load_app_signatures,
    load_field_rules,
    load_label_rules,
)
from flowloom.sources.tables import load_table


def stored_label_rules(spark: SparkSession, data_dir: str) -> list[LabelRule]:
    """Load and validate the label rules in ``data_dir``."""
    return load_label_rules(load_table(spark, data_dir, "label_rules"))


def stored_inspector(
    spark: SparkSession,
    data_dir: str,
    options: tuple[str, ...] = (),
    limits: ExportLimits = ExportLimits(),
) -> Inspector:
    """Build an inspector from the label and field rules in ``data_dir``."""
    field_rules = load_field_rules(load_table(spark, data_dir, "field_rules"), options)
    return Inspector(stored_label_rules(spark, data_dir), field_rules, limits)


def _load_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payloads", spread=True)


def _load_protocol_records(
    spark: SparkSession, data_dir: str, template: text.ProtocolTemplate
) -> DataFrame:
    return text.extract_protocol_records(
        _load_payloads(spark, data_dir), stored_inspector(spark, data_dir), template
    )


def payload_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the byte entropy of each source and destination payload, scaled to 0-255."""
    entropy_columns = [
        byte_entropy(f"{side}payload").alias(f"{side}entropy") for side in "sd"
    ]
    return load_table(spark, data_dir, "payloads").select("flow_id", *entropy_columns)


def label_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's application label, matching rule and match stage."""
    labelled = label_payloads(
        _load_payloads(spark, data_dir), stored_label_rules(spark, data_dir)
    )
    return labelled.select("flow_id", "app_label", "rule_name", "stage")


def match_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signatures that match each payload, with the first offset and match count."""
    return find_signature_hits(
        _load_payloads(spark, data_dir), stored_label_rules(spark, data_dir)
    )


def extract_fields(
    spark: SparkSession, data_dir: str, limits: ExportLimits = ExportLimits()
) -> DataFrame:
    """Return one row per value extracted by the active field rules, subject to the export limits."""
    inspected = stored_inspector(spark, data_dir, limits=limits).inspect(
        _load_payloads(spark, data_dir)
    )
    return explode_extracted_values(inspected).select(
        "flow_id", "pos", "app_label", "elem_name", "direction", "field_value"
    )


def http_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract request lines, statuses and common headers from each HTTP flow."""
    return _load_protocol_records(spark, data_dir, text.HTTP)


def http_optional_fields(
    spark: SparkSession, data_dir: str, mobile: bool = True, extra: bool = True
) -> DataFrame:
    """Extract opt-in HTTP headers: ``mobile`` subscriber identifiers and ``extra`` headers."""
    options = tuple(
        name for name, enabled in (("mobile", mobile), ("extra", extra)) if enabled
    )
    return text.extract_optional_http_values(
        _load_payloads(spark, data_dir), stored_inspector(spark, data_dir, options)
    )


def ftp_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the login, transfers and response codes from each FTP control flow."""
    return _load_protocol_records(spark, data_dir, text.FTP)


def imap_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the capabilities, login, mailbox commands and message counts from each IMAP flow."""
    return _load_protocol_records(spark, data_dir, text.IMAP)


def rtsp_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract requests, responses and stream quality reports from each RTSP flow."""
    return _load_protocol_records(spark, data_dir, text.RTSP)


def sip_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commands, routing headers, addresses and user agents from each SIP flow."""
    return _load_protocol_records(spark, data_dir, text.SIP)


def nntp_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commands and responses from each NNTP flow."""
    return _load_protocol_records(spark, data_dir, text.NNTP)


def pop_mailbox_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commands and the first line of every response from each POP3 flow."""
    return _load_protocol_records(spark, data_dir, text.POP3)


def smtp_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the greeting, STARTTLS usage and notable responses from each SMTP session."""
    return text.extract_smtp_sessions(
        _load_payloads(spark, data_dir), stored_inspector(spark, data_dir)
    )


def irc_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commands and numeric replies from IRC flows."""
    return text.extract_irc_lines(
        _load_payloads(spark, data_dir), stored_inspector(spark, data_dir)
    )


def tftp_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract file read and write requests from TFTP flows."""
    return text.extract_tftp_requests(
        _load_payloads(spark, data_dir), stored_inspector(spark, data_dir)
    )


def cleartext_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers that receive cleartext credentials, omitting the credentials from the output."""
    flows = load_table(spark, data_dir, "flows")
    return audits.find_credential_exposure(
        _load_payloads(spark, data_dir), flows, stored_inspector(spark, data_dir)
    )


def services_off_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applications running on nonstandard ports."""
    return audits.find_nonstandard_port_services(
        _load_payloads(spark, data_dir), stored_label_rules(spark, data_dir)
    )


def classify_by_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each payload's application protocol and service using the stored signatures and service domains."""
    signatures = load_app_signatures(load_table(spark, data_dir, "app_signatures"))
    classified = classify_by_tables(
        _load_payloads(spark, data_dir),
        signatures,
        load_table(spark, data_dir, "service_domains"),
    )
    return classified.select(
        "flow_id", "l7_protocol", "l7_sub_protocol", "host_name", "applabel"
    )
