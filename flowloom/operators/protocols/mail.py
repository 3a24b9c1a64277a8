"""Parse the client payload of SMTP sessions into email messages (RFC 5321 and 5322)."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    get,
    instr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring_index,
    transform,
)

from flowloom.functions.arrays import find_first
from flowloom.functions.binary import decode_latin1
from flowloom.operators.scaling import evaluate_once

EXCLUDED_HEADERS = ("dkim",)

# CRLF is replaced with this sentinel, which is outside the Latin-1 range. A line is then a sequence of
# non-sentinel characters, and a bare CR or LF does not terminate it.
EOL = "Ā"
_LINE_PATTERN = f"[^{EOL}]*+{EOL}"
_LINE_START_PATTERN = f"(?<![^{EOL}])"

# Matches one message. Groups: the preceding SMTP commands, the content, and the optional end-of-data line.
_MAIL_PATTERN = rf"(?i)\G((?:(?!DATA{EOL}){_LINE_PATTERN})*+)DATA{EOL}((?:(?!\.{EOL}){_LINE_PATTERN})*+)(\.{EOL})?"


def _find_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def _unfold(lines: Column | str) -> Column:
    return regexp_replace(lines, f"{EOL}(?=[ \t])", "")


def _split_messages(sessions: DataFrame) -> DataFrame:
    """Return one row per message with its ``content`` and all preceding SMTP ``commands``."""
    client_text = sessions.select(
        "flow_id",
        replace(decode_latin1("spayload"), lit("\r\n"), lit(EOL)).alias("text"),
    )
    matches = evaluate_once(
        client_text,
        dialogs=_find_all("text", _MAIL_PATTERN, 1),
        contents=_find_all("text", _MAIL_PATTERN, 2),
        ends=_find_all("text", _MAIL_PATTERN, 3),
    )
    return matches.selectExpr(
        "*", "posexplode(contents) AS (index, content)"
    ).selectExpr(
        "flow_id",
        "index + 1 AS message_no",
        "array_join(slice(dialogs, 1, index + 1), '') AS commands",
        "content",
        "ends[index] != '' AS is_complete",
    )


def mail_messages(
    sessions: DataFrame, excluded_headers: Sequence[str] = EXCLUDED_HEADERS
) -> DataFrame:
    """Return one row per email message with its envelope, subject and headers.

    Headers whose name starts with a prefix in ``excluded_headers`` (case-insensitive) are dropped.
    """
    envelope = regexp_replace(
        "commands", rf"(?is)\A.*{_LINE_START_PATTERN}(?=MAIL FROM:)", ""
    )
    header_section = _unfold(regexp_extract("content", rf"\A(?:[^{EOL}]++{EOL})*+", 0))
    fields = transform(
        _find_all(header_section, f"{_LINE_START_PATTERN}([^:{EOL}]*+:[^{EOL}]*+)"),
        _split_header,
    )
    messages = _split_messages(sessions).withColumns(
        {"envelope": envelope, "fields": fields}
    )
    mail_from = regexp_extract("envelope", rf"(?i)\AMAIL FROM:([^{EOL}]*)", 1)
    declared_size = regexp_extract(
        regexp_replace(mail_from, "<[^>]*>", " "), r"(?i)(?<![^ \t])SIZE=([0-9]+)", 1
    )
    exclude_pattern = (
        rf"(?i)\A(?:{'|'.join(map(re.escape, excluded_headers)) or '(?!)'})"
    )
    subject = find_first(
        "fields", lambda field: field["header_name"].rlike(r"(?i)\Asubject\z")
    )
    return messages.select(
        "flow_id",
        "message_no",
        get(_find_all(mail_from, "<([^>]*)>"), 0).alias("sender"),
        _find_all(
            "envelope", f"(?i){_LINE_START_PATTERN}RCPT TO:[^<{EOL}]*<([^>{EOL}]*)>"
        ).alias("recipients"),
        declared_size.try_cast("bigint").alias("declared_size"),
        subject["header_value"].alias("subject"),
        F.filter(
            "fields", lambda field: ~field["header_name"].rlike(exclude_pattern)
        ).alias("headers"),
        "is_complete",
    )


def _split_header(line: Column) -> Column:
    value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
    return struct(
        substring_index(line, ":", 1).alias("header_name"), value.alias("header_value")
    )


def extract_attachments_and_links(sessions: DataFrame) -> DataFrame:
    """Extract attachment filenames and URLs from each message's headers and body, without decoding them."""
    messages = _split_messages(sessions).withColumn("content", _unfold("content"))
    filenames = _find_all(
        "content",
        f'(?i){_LINE_START_PATTERN}Content-Disposition:[^{EOL}]*?filename=("[^"{EOL}]*|[^; \t{EOL}]*)',
    )
    return messages.select(
        "flow_id",
        "message_no",
        transform(filenames, lambda name: regexp_replace(name, r'\A"', "")).alias(
            "filenames"
        ),
        _find_all("content", '(https?://[!-~&&[^<>"]]+)').alias("urls"),
    )
