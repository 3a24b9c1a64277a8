"""Per-protocol records built from the values extracted by field rules."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, inline, lit, size, substring_index

from flowloom.functions.binary import read_uint
from flowloom.operators.fields import (
    Inspector,
    filter_extracted_by_element,
    explode_extracted_values,
    values_of,
)


class ProtocolTemplate(NamedTuple):
    """A protocol's application label and the names of the elements in its record."""

    app_label: int
    elements: Sequence[str]


def _build_template(
    app_label: int, protocol: str, field_names: str
) -> ProtocolTemplate:
    return ProtocolTemplate(
        app_label, [f"{protocol}_{name}" for name in field_names.split()]
    )


HTTP = _build_template(
    80,
    "http",
    "server user_agent request connection referer location host content_length age status accept_language "
    "accept content_type version cookie set_cookie authorization via x_forwarded_for refresh",
)
FTP = _build_template(21, "ftp", "transfer user password type response")
IMAP = _build_template(
    143, "imap", "capability login starttls authenticate command exists recent"
)
RTSP = _build_template(
    554,
    "rtsp",
    "url version status content_length command content_type transport cseq location packets_received user_agent jitter",
)
SIP = _build_template(
    5060, "sip", "invite command via max_forwards address content_length user_agent"
)
NNTP = _build_template(119, "nntp", "command response")
POP3 = _build_template(110, "pop", "command response")
SMTP_LABEL, TFTP_LABEL, IRC_LABEL = 25, 69, 194


def extract_protocol_records(
    payloads: DataFrame, inspector: Inspector, template: ProtocolTemplate
) -> DataFrame:
    """Return one row per flow of the template's protocol, with an array of values for each element."""
    return inspector.inspect(payloads, [template.app_label]).select(
        "flow_id", *map(values_of, template.elements)
    )


def extract_optional_http_values(
    payloads: DataFrame, inspector: Inspector
) -> DataFrame:
    """Return the HTTP values extracted by the inspector's enabled option groups."""
    values = explode_extracted_values(
        inspector.inspect(payloads, [HTTP.app_label])
    ).filter("option_group IS NOT NULL")
    return values.select(
        "flow_id", "pos", "option_group", "elem_name", "direction", "field_value"
    )


def extract_smtp_sessions(payloads: DataFrame, inspector: Inspector) -> DataFrame:
    """Return each SMTP session's client greeting, whether it requested TLS, and its banner and error responses."""
    return inspector.inspect(payloads, [SMTP_LABEL]).select(
        "flow_id",
        get(values_of("smtp_hello"), 0).alias("smtp_hello"),
        (size(values_of("smtp_starttls")) > 0).alias("smtp_starttls"),
        values_of("smtp_response"),
    )


def extract_irc_lines(payloads: DataFrame, inspector: Inspector) -> DataFrame:
    """Return one row per IRC command or numeric reply, with its first token as ``verb``."""
    messages = inspector.inspect(payloads, [IRC_LABEL]).select(
        "flow_id", inline(filter_extracted_by_element("irc_message"))
    )
    verb = substring_index("field_value", " ", 1)
    return messages.select(
        "flow_id",
        "pos",
        "direction",
        col("field_value").alias("message"),
        verb.alias("verb"),
        verb.rlike(r"\A[0-9]{3}\z").alias("is_reply"),
    )


def extract_tftp_requests(payloads: DataFrame, inspector: Inspector) -> DataFrame:
    """Return each TFTP flow's request type (read or write), filename and transfer mode."""
    filename_field = get(filter_extracted_by_element("tftp_filename"), 0)
    opcode = read_uint(
        get(array("spayload", "dpayload"), filename_field["direction"]), 1
    )
    return inspector.inspect(payloads, [TFTP_LABEL]).select(
        "flow_id",
        get(lit(["read", "write"]), opcode - 1).alias("request_kind"),
        filename_field["field_value"].alias("tftp_filename"),
        get(values_of("tftp_mode"), 0).alias("tftp_mode"),
    )
