"""Queries that decode application protocols from stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators.audits import modbus_write_audit
from flowloom.operators.caches import aggregate_dns_answers, aggregate_certificates
from flowloom.operators.labels import label_payloads
from flowloom.operators.protocols import dns, industrial, mail, ssh, tls
from flowloom.operators.protocols.text import SMTP_LABEL
from flowloom.queries.inspection import stored_label_rules
from flowloom.sources.tables import load_table, materialize


def _load_labelled_payloads(
    spark: SparkSession, data_dir: str, label: int
) -> DataFrame:
    payloads = load_table(spark, data_dir, "payloads", spread=True)
    return label_payloads(payloads, stored_label_rules(spark, data_dir), only=[label])


def smtp_messages(
    spark: SparkSession,
    data_dir: str,
    excluded_headers: tuple[str, ...] = mail.EXCLUDED_HEADERS,
) -> DataFrame:
    """Return one row per email, with its envelope, subject and headers."""
    return mail.mail_messages(
        _load_labelled_payloads(spark, data_dir, SMTP_LABEL), excluded_headers
    )


def smtp_attachments_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attachment names and URLs from each email."""
    return mail.extract_attachments_and_links(
        _load_labelled_payloads(spark, data_dir, SMTP_LABEL)
    )


def dns_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per DNS question or resource record."""
    return dns.decode_records(_load_labelled_payloads(spark, data_dir, dns.DNS_LABEL))


def dns_record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the type-specific fields of MX, SRV and SOA records."""
    return dns.decode_record_details(
        _load_labelled_payloads(spark, data_dir, dns.DNS_LABEL)
    )


def dnssec_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode DNSSEC key, signature and denial-of-existence records."""
    return dns.decode_dnssec_records(
        _load_labelled_payloads(spark, data_dir, dns.DNS_LABEL)
    )


def dedup_payload_dns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated DNS cache for sensors that store payloads without decoding them."""
    return aggregate_dns_answers(
        materialize(
            dns.decode_records(
                _load_labelled_payloads(spark, data_dir, dns.DNS_LABEL), keep=("ts",)
            )
        )
    )


def tls_handshakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server name, versions, and offered and selected cipher suites for each TLS flow."""
    return tls.decode_handshakes(
        _load_labelled_payloads(spark, data_dir, tls.TLS_LABEL)
    )


def tls_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute JA3 and JA3S fingerprints and the frequency of each client fingerprint."""
    return tls.fingerprint_handshakes(
        _load_labelled_payloads(spark, data_dir, tls.TLS_LABEL)
    )


def tls_certificates(
    spark: SparkSession, data_dir: str, raw: bool = False
) -> DataFrame:
    """Return decoded server certificates, or their bytes if ``raw`` is set."""
    return tls.decode_certificates(
        _load_labelled_payloads(spark, data_dir, tls.TLS_LABEL), raw
    )


def tls_certificate_extensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode server certificate extensions, including DNS subject alternative names and CA flags."""
    return tls.decode_certificate_extensions(
        _load_labelled_payloads(spark, data_dir, tls.TLS_LABEL)
    )


def dedup_payload_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated certificate cache for sensors that store payloads without decoding them."""
    certificates = tls.decode_certificates(
        _load_labelled_payloads(spark, data_dir, tls.TLS_LABEL), keep=("ts",)
    )
    return aggregate_certificates(
        materialize(certificates.select("ts", "issuer", "serial_no"))
    )


def ssh_handshakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the banners, negotiated algorithms, host key and HASSH fingerprints for each SSH flow."""
    return ssh.decode_openings(_load_labelled_payloads(spark, data_dir, ssh.SSH_LABEL))


def modbus_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per Modbus/TCP message."""
    return industrial.decode_modbus(
        _load_labelled_payloads(spark, data_dir, industrial.MODBUS_LABEL)
    )


def dnp3_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per DNP3 frame, with its checksums verified."""
    return industrial.decode_dnp3(
        _load_labelled_payloads(spark, data_dir, industrial.DNP3_LABEL)
    )


def enip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per EtherNet/IP encapsulation message."""
    return industrial.decode_enip(
        _load_labelled_payloads(spark, data_dir, industrial.ENIP_LABEL)
    )


def audit_modbus_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize Modbus write requests and their responses by host and controller."""
    return modbus_write_audit(
        _load_labelled_payloads(spark, data_dir, industrial.MODBUS_LABEL),
        load_table(spark, data_dir, "flows"),
    )
