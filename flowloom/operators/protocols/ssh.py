"""Decode the unencrypted SSH handshake (RFC 4253) and compute HASSH fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    encode,
    lit,
    md5,
    nullif,
    regexp_extract,
    split,
    transform,
    when,
)

from flowloom.functions.arrays import find_first
from flowloom.functions.binary import (
    slice_bytes,
    decode_latin1,
    lower_hex,
    split_frames,
    read_length_prefixed_fields,
    read_uint,
)
from flowloom.operators.scaling import evaluate_once

SSH_LABEL = 22
KEXINIT = 20
NEWKEYS = 21
KEX_REPLY = 31
GROUP_EXCHANGE_REPLY = 33

# Indexes into the ten KEXINIT algorithm lists. For cipher, MAC and compression, the server-to-client list is at index + 1.
KEX = 0
HOST_KEY = 1
CIPHER = 2
MAC = 4
COMPRESSION = 6
PAYLOAD_COLUMN_BY_ROLE = {"client": "spayload", "server": "dpayload"}


def _handshake_messages(payload: Column, greeting: Column) -> Column:
    """Return the messages between the banner and NEWKEYS, which starts encryption."""

    def packet_size(remaining: Column) -> Column:
        length = read_uint(remaining, 0, 4)
        return when(
            (read_uint(remaining, 4) + 1 < length)
            & (read_uint(remaining, 5) != NEWKEYS),
            length + 4,
        )

    packets = split_frames(
        when(greeting != "", slice_bytes(payload, F.length(greeting))), 6, packet_size
    )["frames"]
    return transform(
        packets,
        lambda packet: slice_bytes(
            packet, 5, F.length(packet) - 5 - read_uint(packet, 4)
        ),
    )


def _first_message(role: str, message_type: int) -> Column:
    return find_first(
        f"{role}_messages", lambda message: read_uint(message, 0) == message_type
    )


def _algorithm_lists(role: str) -> Column:
    after_cookie = slice_bytes(_first_message(role, KEXINIT), 17)
    return transform(
        read_length_prefixed_fields(after_cookie, [4] * 10)["fields"],
        lambda name_list: decode_latin1(name_list),
    )


def _negotiated_algorithm(index: int) -> Column:
    """Return the first algorithm in the client's list that the server also supports."""
    client_algorithms, server_algorithms = (
        split(col(f"{role}_lists")[index], ",") for role in PAYLOAD_COLUMN_BY_ROLE
    )
    return find_first(
        client_algorithms,
        lambda name: (name != "") & array_contains(server_algorithms, name),
    )


def _fingerprint_string(role: str) -> Column:
    name_lists = col(f"{role}_lists")
    direction_offset = int(role == "server")
    hassh_fields = [
        name_lists[KEX],
        *(name_lists[index + direction_offset] for index in (CIPHER, MAC, COMPRESSION)),
    ]
    return when(name_lists.isNotNull(), concat_ws(";", *hassh_fields))


def _fingerprint(role: str) -> Column:
    return md5(encode(_fingerprint_string(role), "ISO-8859-1"))


def decode_openings(payloads: DataFrame) -> DataFrame:
    """Return one row per flow with its banners, negotiated algorithms, host key and fingerprints (null if not observed)."""
    greeting_pattern = r"\A(?:(?!SSH-)[^\n]*+\n)*+SSH-[^\n]*+\n"
    handshakes = evaluate_once(
        payloads,
        **{
            f"{role}_greeting": regexp_extract(
                decode_latin1(column), greeting_pattern, 0
            )
            for role, column in PAYLOAD_COLUMN_BY_ROLE.items()
        },
    )
    handshakes = evaluate_once(
        handshakes,
        **{
            f"{role}_messages": _handshake_messages(
                col(column), col(f"{role}_greeting")
            )
            for role, column in PAYLOAD_COLUMN_BY_ROLE.items()
        },
    )
    handshakes = evaluate_once(
        handshakes,
        **{f"{role}_lists": _algorithm_lists(role) for role in PAYLOAD_COLUMN_BY_ROLE},
    )
    banners = {
        role: regexp_extract(f"{role}_greeting", r"(?:\A|\n)(SSH-[^\n]*?)\r*\n\z", 1)
        for role in PAYLOAD_COLUMN_BY_ROLE
    }
    kex_reply = coalesce(
        _first_message("server", GROUP_EXCHANGE_REPLY),
        _first_message("server", KEX_REPLY),
    )
    return handshakes.select(
        "flow_id",
        *[
            nullif(banner, lit("")).alias(f"{role}_banner")
            for role, banner in banners.items()
        ],
        _negotiated_algorithm(KEX).alias("kex"),
        _negotiated_algorithm(HOST_KEY).alias("host_key_algorithm"),
        _negotiated_algorithm(CIPHER).alias("cipher"),
        _negotiated_algorithm(MAC).alias("mac"),
        _negotiated_algorithm(COMPRESSION).alias("compression_method"),
        lower_hex(
            read_length_prefixed_fields(slice_bytes(kex_reply, 1), [4])["fields"][0]
        ).alias("host_key"),
        _fingerprint_string("client").alias("client_algorithms"),
        _fingerprint_string("server").alias("server_algorithms"),
        _fingerprint("client").alias("hassh"),
        _fingerprint("server").alias("server_hassh"),
    )
