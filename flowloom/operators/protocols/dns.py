"""Decode DNS messages (RFC 1035, 2782, 4034 and 5155).

Spark expressions cannot follow name compression pointers, so a small Python helper locates
the records and decompresses their names. All other fields are parsed by Spark.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    isnotnull,
    length,
    lit,
    transform,
    when,
)

from flowloom.functions.addresses import format_ipv4, format_ipv6
from flowloom.functions.binary import (
    slice_bytes,
    apply_decoder,
    lower_hex,
    read_length_prefixed_fields,
    read_uint,
)
from flowloom.operators.protocols import explode_by_direction
from flowloom.operators.scaling import evaluate_once

DNS_LABEL = 53
A = 1
NS = 2
CNAME = 5
SOA = 6
PTR = 12
MX = 15
TXT = 16
AAAA = 28
SRV = 33
DS = 43
RRSIG = 46
NSEC = 47
DNSKEY = 48
NSEC3 = 50
NSEC3PARAM = 51

# RDATA layout by record type: bytes before the names, number of names, bytes after them (None if variable).
RDATA_LAYOUTS = {
    A: (4, 0, 0),
    NS: (0, 1, 0),
    CNAME: (0, 1, 0),
    SOA: (0, 2, 20),
    PTR: (0, 1, 0),
    MX: (2, 1, 0),
    AAAA: (16, 0, 0),
    SRV: (6, 1, 0),
    RRSIG: (18, 1, None),
    NSEC: (0, 1, None),
}

_RECORDS_TYPE = "array<struct<rr_section int, rr_name string, rr_type int, ttl bigint, texts array<string>, data binary>>"
_PARSE_ERRORS = (ValueError, IndexError, struct.error)


def _read_name(message: bytes, offset: int) -> tuple[str, int]:
    """Return the domain name at ``offset`` and the offset of the next field."""
    labels, pointers = [], []
    while size := message[offset]:
        if size < 64:
            labels.append(message[offset + 1 : offset + 1 + size])
            offset += 1 + size
        elif size >= 192 and offset not in pointers:
            pointers.append(offset)
            offset = (size - 192) * 256 + message[offset + 1]
        else:
            raise ValueError("reserved label type or pointer loop")
    return b".".join(labels).decode("latin-1"), (
        pointers[0] + 2 if pointers else offset + 1
    )


def _read_rdata(
    message: bytes, rr_type: int, start: int, end: int
) -> tuple[list[str], bytes]:
    """Return the names or text strings in a record's RDATA, and the remaining bytes around them."""
    prefix_size, name_count, suffix_size = RDATA_LAYOUTS.get(rr_type, (0, 0, None))
    texts, offset = [], start + prefix_size
    for _ in range(name_count):
        name, offset = _read_name(message, offset)
        texts.append(name)
    while rr_type == TXT and offset < end:
        texts.append(
            message[offset + 1 : offset + 1 + message[offset]].decode("latin-1")
        )
        offset += 1 + message[offset]
    if offset > end or suffix_size not in (None, end - offset):
        raise ValueError("the data does not fit its length")
    return texts, message[start : start + prefix_size] + message[offset:end]


def _read_records(message: bytes) -> list[tuple]:
    """Parse a message's questions and resource records, stopping at the first truncated or malformed one."""
    records, offset = [], 12
    with suppress(*_PARSE_ERRORS):
        for section, count in enumerate(struct.unpack_from("!4H", message, 4)):
            for _ in range(count):
                name, offset = _read_name(message, offset)
                if section == 0:
                    records.append(
                        (
                            section,
                            name,
                            struct.unpack_from("!H2x", message, offset)[0],
                            None,
                            None,
                            None,
                        )
                    )
                    offset += 4
                    continue
                rr_type, ttl, rdlength = struct.unpack_from("!H2xIH", message, offset)
                start, offset = offset + 10, offset + 10 + rdlength
                if offset > len(message):
                    return records
                rdata = None, None
                # A malformed RRSIG or NSEC record gets null RDATA, but the rest of the message is still parsed.
                with suppress(*(_PARSE_ERRORS if rr_type in (RRSIG, NSEC) else ())):
                    rdata = _read_rdata(message, rr_type, start, offset)
                records.append((section, name, rr_type, ttl, *rdata))
    return records


def _is_response(message: Column | str) -> Column:
    return read_uint(message, 2, 2).bitwiseAND(0x8000) != 0


def _parse_raw_records(payloads: DataFrame) -> DataFrame:
    flags = read_uint("side", 2, 2)
    messages = evaluate_once(
        explode_by_direction(payloads),
        dns_id=read_uint("side", 0, 2),
        is_response=_is_response("side"),
        authoritative=flags.bitwiseAND(0x0400) != 0,
        rcode=flags.bitwiseAND(0x000F),
    )
    decoded = messages.withColumn(
        "records", apply_decoder(_read_records, _RECORDS_TYPE, "side")
    )
    # With a non-outer explode, Spark would infer a non-empty filter that runs the decoder a second time.
    records = decoded.selectExpr(
        "*", "posexplode_outer(records) AS (index, record)"
    ).filter("index IS NOT NULL")
    return records.selectExpr("*", "index + 1 AS record_no", "record.*")


def _select_by_rr_type(
    values_by_type: Mapping[int | tuple[int, ...], Column],
    rr_type: Column | None = None,
) -> Column:
    """Return the value mapped to the record's type, or null for other types."""
    rr_type = col("rr_type") if rr_type is None else rr_type
    conditions = [
        rr_type.isin(*types) if isinstance(types, tuple) else rr_type == types
        for types in values_by_type
    ]
    return coalesce(
        *[
            when(condition, value)
            for condition, value in zip(conditions, values_by_type.values())
        ]
    )


def _record_value(record: Column) -> Column:
    values_by_type = {
        A: format_ipv4(record["data"]),
        AAAA: format_ipv6(record["data"]),
        (NS, CNAME, SOA, PTR, MX, SRV): get(record["texts"], 0),
        TXT: array_join(record["texts"], ""),
    }
    return when(
        record["rr_section"] > 0, _select_by_rr_type(values_by_type, record["rr_type"])
    )


def extract_answers(message: Column) -> Column:
    """Return (rr_name, rr_type, rr_value) for each record with a value, in order; empty unless the message is a response."""

    def to_answer(record: Column) -> Column:
        fields = [record[name].alias(name) for name in ("rr_name", "rr_type")]
        return F.struct(*fields, _record_value(record).alias("rr_value"))

    records = apply_decoder(
        _read_records,
        _RECORDS_TYPE,
        when(_is_response(message), message).otherwise(lit(b"")),
    )
    return F.filter(
        transform(records, to_answer), lambda answer: answer["rr_value"].isNotNull()
    )


def decode_records(
    payloads: DataFrame, keep: tuple[str, ...] = ("flow_id",)
) -> DataFrame:
    """Return one row per question or resource record, with the header fields and the record's primary value.

    Pass ``keep=("flow_id", "ts")`` to produce DNS sightings, the input to the DNS cache and history.
    """
    return _parse_raw_records(payloads).select(
        *keep,
        *"direction record_no dns_id is_response authoritative rcode rr_section rr_name rr_type ttl".split(),
        _record_value(col("record")).alias("rr_value"),
    )


def _filter_answers_by_type(payloads: DataFrame, *types: int) -> DataFrame:
    return _parse_raw_records(payloads).filter(
        (col("rr_section") > 0) & col("rr_type").isin(*types)
    )


def _with_details(records: DataFrame, **details: Column) -> DataFrame:
    detail_cols = [value.alias(name) for name, value in details.items()]
    return records.select(
        "flow_id", "direction", "record_no", "rr_name", "rr_type", *detail_cols
    )


def decode_record_details(payloads: DataFrame) -> DataFrame:
    """Decode the type-specific fields of MX, SRV and SOA records."""
    soa_fields = ["soa_serial", "soa_refresh", "soa_retry", "soa_expire", "soa_minimum"]
    return _with_details(
        _filter_answers_by_type(payloads, MX, SRV, SOA),
        target_name=get("texts", 0),
        preference=_select_by_rr_type({(MX, SRV): read_uint("data", 0, 2)}),
        srv_weight=_select_by_rr_type({SRV: read_uint("data", 2, 2)}),
        srv_port=_select_by_rr_type({SRV: read_uint("data", 4, 2)}),
        soa_mailbox=get("texts", 1),
        **{
            name: _select_by_rr_type({SOA: read_uint("data", 4 * index, 4)})
            for index, name in enumerate(soa_fields)
        },
    )


def decode_dnssec_records(payloads: DataFrame) -> DataFrame:
    """Decode well-formed DS, RRSIG, NSEC, DNSKEY, NSEC3 and NSEC3PARAM records, without DNSSEC validation."""
    nsec3_types = (NSEC3, NSEC3PARAM)
    records = evaluate_once(
        _filter_answers_by_type(payloads, DS, RRSIG, NSEC, DNSKEY, *nsec3_types),
        salted=_select_by_rr_type(
            {
                NSEC3: read_length_prefixed_fields(slice_bytes("data", 4), [1, 1]),
                NSEC3PARAM: read_length_prefixed_fields(slice_bytes("data", 4), [1]),
            }
        ),
    )
    is_well_formed = _select_by_rr_type(
        {
            (DS, DNSKEY): length("data") >= 4,
            (RRSIG, NSEC): isnotnull("data"),
            NSEC3: isnotnull("salted"),
            NSEC3PARAM: length("salted.rest") == 0,
        }
    )
    return _with_details(
        records.filter(is_well_formed),
        algorithm_no=_select_by_rr_type(
            {
                (DS, RRSIG): read_uint("data", 2),
                DNSKEY: read_uint("data", 3),
                nsec3_types: read_uint("data", 0),
            }
        ),
        key_tag=_select_by_rr_type(
            {DS: read_uint("data", 0, 2), RRSIG: read_uint("data", 16, 2)}
        ),
        digest_type=_select_by_rr_type({DS: read_uint("data", 3)}),
        key_protocol=_select_by_rr_type({DNSKEY: read_uint("data", 2)}),
        flags=_select_by_rr_type(
            {DNSKEY: read_uint("data", 0, 2), nsec3_types: read_uint("data", 1)}
        ),
        type_covered=_select_by_rr_type({RRSIG: read_uint("data", 0, 2)}),
        label_count=_select_by_rr_type({RRSIG: read_uint("data", 3)}),
        original_ttl=_select_by_rr_type({RRSIG: read_uint("data", 4, 4)}),
        inception=_select_by_rr_type({RRSIG: read_uint("data", 12, 4)}),
        expiration=_select_by_rr_type({RRSIG: read_uint("data", 8, 4)}),
        other_name=get("texts", 0),
        iterations=_select_by_rr_type({nsec3_types: read_uint("data", 2, 2)}),
        salt=lower_hex(get("salted.fields", 0)),
        type_bitmap=lower_hex(
            _select_by_rr_type({NSEC: col("data"), NSEC3: col("salted.rest")})
        ),
        material=lower_hex(
            _select_by_rr_type(
                {
                    (DS, DNSKEY): slice_bytes("data", 4),
                    RRSIG: slice_bytes("data", 18),
                    NSEC3: get("salted.fields", 1),
                }
            )
        ),
    )
