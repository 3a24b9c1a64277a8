"""Deep packet inspection of metered flows: labels, extracted values, DNS answers and certificates in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from flowloom.functions.x509 import chain_identities
from flowloom.operators.fields import Inspector
from flowloom.operators.protocols import dns, tls
from flowloom.operators.scaling import evaluate_once


def inspect_with_dns_and_tls(flows: DataFrame, inspector: Inspector) -> DataFrame:
    """Run :meth:`Inspector.inspect` and add ``dns_answers``, ``server_name`` and ``certificates``.

    For flows labelled as another protocol, the arrays are empty and the server name is null.
    """

    def payload_for_label(label: int, payload_col: str) -> Column:
        return when(col("app_label") == label, col(payload_col)).otherwise(lit(b""))

    handshakes = evaluate_once(
        inspector.inspect(flows),
        server_name=tls.server_name(
            tls.client_hello(payload_for_label(tls.TLS_LABEL, "spayload"))
        ),
        chain=tls.certificate_chain(payload_for_label(tls.TLS_LABEL, "dpayload")),
    )
    answers = concat(
        *[
            dns.extract_answers(payload_for_label(dns.DNS_LABEL, payload_col))
            for payload_col in ("spayload", "dpayload")
        ]
    )
    return handshakes.withColumns(
        {"dns_answers": answers, "certificates": chain_identities("chain")}
    ).drop("chain")


def extract_dns_sightings(inspected: DataFrame) -> DataFrame:
    """Explode each flow's DNS answers into sightings with the flow's ``sid`` and start time."""
    return inspected.selectExpr(
        "sid", "stime AS ts", "true AS is_response", "inline(dns_answers)"
    )


def extract_certificate_sightings(inspected: DataFrame) -> DataFrame:
    """Explode each flow's certificates into sightings with the flow's ``sid`` and start time."""
    return inspected.selectExpr("sid", "stime AS ts", "inline(certificates)")
