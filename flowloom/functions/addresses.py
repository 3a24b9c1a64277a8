"""Convert IPv4 and IPv6 addresses between strings, bytes and sortable keys.

A key encodes an address as 32 lowercase hex digits, with IPv4 mapped into ``::ffff:0:0/96``. Keys sort
lexicographically in address order, and all representations of an address normalize to the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    left,
    lit,
    lower,
    lpad,
    regexp_count,
    regexp_replace,
    repeat,
    replace,
    rpad,
    shiftright,
    split,
    substring,
    substring_index,
    when,
)

from flowloom.functions.arrays import let
from flowloom.functions.binary import slice_bytes, lower_hex, read_uint

IPV4_MAPPED_PREFIX = "0" * 20 + "ffff"

# Matches the prefix of an RFC 1918 address string.
PRIVATE_PREFIX = r"\A(?:10|192\.168|172\.(?:1[6-9]|2[0-9]|3[01]))\."

_IPV4_PATTERN = r"\A" + r"\.".join([r"(?!0\d)\d{1,3}+"] * 4) + r"\z"
_HEXTET_PATTERN = "[0-9A-Fa-f]{1,4}+"
_IPV6_SUFFIX_PATTERN = (
    rf"(?:{_HEXTET_PATTERN}:){{0,7}}+(?:{_HEXTET_PATTERN}|\d++\.[\d.]++)"
)
_IPV6_PATTERN = rf"\A(?:{_IPV6_SUFFIX_PATTERN}|(?:{_HEXTET_PATTERN}(?::{_HEXTET_PATTERN}){{0,6}}+)?::(?:{_IPV6_SUFFIX_PATTERN})?)\z"


def is_private(addr: Column) -> Column:
    """Check for a private IPv4 prefix without validating the address. Always false for IPv6."""
    return addr.rlike(PRIVATE_PREFIX)


def ip_key(addr: Column) -> Column:
    """Return the key for a dotted IPv4 or RFC 4291 IPv6 string, or null for invalid or untrimmed input."""
    return when(addr.contains(":"), ipv6_key(addr)).otherwise(
        concat(lit(IPV4_MAPPED_PREFIX), _ipv4_to_hex(addr))
    )


def parse_ipv4_octets(addr: Column) -> Column:
    """Parse a dotted-decimal string into four integers. Return null if it is malformed or has leading zeros."""
    return when(addr.rlike(_IPV4_PATTERN), split(addr, r"\.").cast("array<bigint>"))


def ipv4_number(octets: Column) -> Column:
    """Combine four octets into an integer address. Return null if any exceeds 255."""
    return when(
        array_max(octets) <= 255,
        ((octets[0] * 256 + octets[1]) * 256 + octets[2]) * 256 + octets[3],
    )


def _ipv4_to_hex(addr: Column) -> Column:
    return lpad(lower_hex(let(parse_ipv4_octets(addr), ipv4_number)), 8, "0")


def ipv6_key(addr: Column) -> Column:
    """Return the key for an IPv6 string, or null for invalid input."""
    has_ipv4_suffix = addr.contains(".")

    def expand(num_omitted: Column) -> Column:
        hextets = regexp_replace(lower(addr), r"[0-9]+\..*", "")
        padded = regexp_replace(
            regexp_replace(hextets, "[^:]+", "000$0"), "[^:]*([^:]{4})", "$1"
        )
        hex_digits = replace(
            replace(padded, lit("::"), repeat(lit("0000"), num_omitted)), lit(":")
        )
        ipv4_hex = when(
            has_ipv4_suffix, _ipv4_to_hex(substring_index(addr, ":", -1))
        ).otherwise("")
        return when(
            when(addr.contains("::"), num_omitted > 0).otherwise(num_omitted == 0),
            concat(hex_digits, ipv4_hex),
        )

    num_omitted_hextets = when(has_ipv4_suffix, 7).otherwise(8) - regexp_count(
        addr, lit("[^:]+")
    )
    return when(addr.rlike(_IPV6_PATTERN), let(num_omitted_hextets, expand))


def ip_version(key: Column) -> Column:
    """Return 4 for an IPv4-mapped key, 6 for any other key, or null for null input."""
    return when(key.startswith(IPV4_MAPPED_PREFIX), 4).when(key.isNotNull(), 6)


def fill_host_bits(key: Column, prefix_length: Column, ones: bool) -> Column:
    """Clear all bits of the key after the first ``prefix_length``, or set them if ``ones`` is true."""
    prefix_nibbles = shiftright(prefix_length, 2)
    host_mask = call_function("shiftright", lit(15), prefix_length.bitwiseAND(3))
    filled_nibble = (
        conv(substring(key, prefix_nibbles + 1, 1), 16, 10)
        .cast("int")
        .bitwiseOR(host_mask)
    )
    boundary_digit = lower_hex(filled_nibble if ones else filled_nibble - host_mask)
    return rpad(
        concat(left(key, prefix_nibbles), coalesce(boundary_digit, lit(""))),
        32,
        "f" if ones else "0",
    )


def format_ipv4(packed: Column) -> Column:
    """Format four bytes as a dotted-decimal IPv4 address."""
    return concat_ws(
        ".", *[read_uint(packed, offset).cast("string") for offset in range(4)]
    )


def format_ipv6(packed: Column) -> Column:
    """Format 16 bytes per RFC 5952, compressing the first longest run of two or more zero hextets to ``::``."""

    def compress_zeros(colon_wrapped: Column) -> Column:
        zero_runs = [":" + "0:" * length for length in range(8, 1, -1)]
        candidates = [
            when(
                colon_wrapped.contains(run),
                regexp_replace(colon_wrapped, run + "(.*)", "::$1"),
            )
            for run in zero_runs
        ]
        return regexp_replace(
            coalesce(*candidates, colon_wrapped), r"\A:(?!:)|(?<!:):\z", ""
        )

    hex_digits = lower_hex(packed)
    colon_wrapped = concat(
        lit(":"),
        regexp_replace(regexp_replace(hex_digits, "....", "$0:"), r"\b0{1,3}", ""),
    )
    ipv4_mapped = concat(lit("::ffff:"), format_ipv4(slice_bytes(packed, 12)))
    return when(hex_digits.startswith(IPV4_MAPPED_PREFIX), ipv4_mapped).otherwise(
        let(colon_wrapped, compress_zeros)
    )
