"""Decoding Ethernet frames into IP packets with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    when,
)

from flowloom.functions.addresses import format_ipv4, format_ipv6
from flowloom.functions.binary import slice_bytes, read_uint
from flowloom.functions.tcp import TCP, UDP
from flowloom.operators.scaling import evaluate_once
from flowloom.schemas import PACKET_FIELDS

ETHERTYPE_IPV4 = 0x0800
ETHERTYPE_IPV6 = 0x86DD
ETHERTYPE_VLAN = 0x8100


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode captured frames into the packet columns, keyed by ``file_id`` and ``frame_no``.

    Frames that are not IP, carry more than one VLAN tag, are later IPv4 fragments, or have an
    incomplete or malformed IP, TCP or UDP header give no row. IPv6 extension headers are not
    followed. Rows that report a file's ``fault`` pass through.
    """
    tagged = read_uint("frame", 12, 2) == ETHERTYPE_VLAN
    link = evaluate_once(
        frames,
        vlan=when(tagged, read_uint("frame", 14, 2).bitwiseAND(0xFFF)).otherwise(0),
        typed=when(tagged, slice_bytes("frame", 16)).otherwise(
            slice_bytes("frame", 12)
        ),
    )
    ip = slice_bytes("typed", 2)
    ether_type = read_uint("typed", 0, 2)
    network = evaluate_once(
        link,
        ip=when(ether_type == ETHERTYPE_IPV4, _decode_ipv4(ip)).when(
            ether_type == ETHERTYPE_IPV6, _decode_ipv6(ip)
        ),
    )
    proto, body = col("ip.proto"), col("ip.body")
    transport = evaluate_once(
        network, header_bytes=_transport_header_bytes(proto, body)
    )
    has_ports = proto.isin(TCP, UDP)
    values = {
        "sid": col("sid"),
        "ts": timestamp_micros("at"),
        "vlan": col("vlan"),
        "proto": proto,
        "saddr": _format_address(col("ip.source")),
        "sport": when(has_ports, read_uint(body, 0, 2)).otherwise(0),
        "daddr": _format_address(col("ip.destination")),
        "dport": when(has_ports, read_uint(body, 2, 2)).otherwise(0),
        "ip_bytes": col("ip.ip_bytes"),
        "tcp_flags": when(proto == TCP, read_uint(body, 13)),
        "payload": slice_bytes(body, col("header_bytes")),
    }
    packet = [
        values[name].cast(kind).alias(name) for name, kind in PACKET_FIELDS.items()
    ]
    kept = transport.filter("header_bytes <= length(ip.body) OR fault IS NOT NULL")
    return kept.select("file_id", "frame_no", *packet, "fault", "file_name")


def _build_datagram(
    ip: Column,
    header_bytes: Column,
    ip_bytes: Column,
    proto: Column,
    source: Column,
    destination: Column,
) -> Column:
    """The fields of an IP header, and the captured bytes after it; padding beyond its declared length is left out."""
    fields = struct(
        proto.alias("proto"),
        source.alias("source"),
        destination.alias("destination"),
        ip_bytes.alias("ip_bytes"),
        slice_bytes(ip, header_bytes, ip_bytes - header_bytes).alias("body"),
    )
    return when((header_bytes <= length(ip)) & (header_bytes <= ip_bytes), fields)


def _decode_ipv4(ip: Column) -> Column:
    version_and_words = read_uint(ip, 0)
    is_first_fragment = read_uint(ip, 6, 2).bitwiseAND(0x1FFF) == 0
    header_bytes = (version_and_words - 0x40) * 4
    datagram = _build_datagram(
        ip,
        header_bytes,
        read_uint(ip, 2, 2),
        read_uint(ip, 9),
        slice_bytes(ip, 12, 4),
        slice_bytes(ip, 16, 4),
    )
    return when(version_and_words.between(0x45, 0x4F) & is_first_fragment, datagram)


def _decode_ipv6(ip: Column) -> Column:
    datagram = _build_datagram(
        ip,
        lit(40),
        read_uint(ip, 4, 2) + 40,
        read_uint(ip, 6),
        slice_bytes(ip, 8, 16),
        slice_bytes(ip, 24, 16),
    )
    return when(shiftright(read_uint(ip, 0), 4) == 6, datagram)


def _transport_header_bytes(proto: Column, body: Column) -> Column:
    tcp_words = shiftright(read_uint(body, 12), 4)
    return (
        when(proto == TCP, when(tcp_words >= 5, tcp_words * 4))
        .when(proto == UDP, 8)
        .otherwise(0)
    )


def _format_address(packed: Column) -> Column:
    return when(length(packed) == 4, format_ipv4(packed)).otherwise(format_ipv6(packed))
