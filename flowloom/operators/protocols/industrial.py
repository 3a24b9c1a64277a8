"""Decoders for industrial control protocols: Modbus/TCP, DNP3 and EtherNet/IP.

Each direction's payload is parsed from its first byte up to the first malformed or truncated message.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    col,
    expr,
    forall,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
    transform,
    unhex,
    when,
)

from flowloom.functions.binary import (
    slice_bytes,
    concat_bytes,
    lower_hex,
    split_frames,
    read_uint,
    read_uint_le,
    read_uint_array,
)
from flowloom.operators.protocols import explode_by_direction

MODBUS_LABEL = 502
DNP3_LABEL = 20000
ENIP_LABEL = 44818

DNP3_START_MARKER = 0x0564
DNP3_HEADER_BYTES = 10
DNP3_BLOCK_BYTES = 16
CRC_BYTES = 2
DNP3_FIRST_SEGMENT = 0x40
DNP3_FIRST_RESPONSE = 129

# The CRC-16/DNP polynomial, bit-reversed.
DNP3_CRC_POLYNOMIAL = 0xA6BC

ENIP_HEADER_BYTES = 24
MESSAGE_KEY = ("flow_id", "direction", "message_no")


def _split_messages(
    payloads: DataFrame, min_size: int, message_size: Callable[[Column], Column]
) -> DataFrame:
    frames = split_frames(col("side"), min_size, message_size)["frames"]
    messages = explode_by_direction(payloads).select(
        "*", posexplode(frames).alias("index", "message")
    )
    return messages.withColumn("message_no", col("index") + 1)


def decode_modbus(payloads: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return one row per Modbus message with its transaction, unit, function code, data and the ``keep`` columns."""

    def message_size(remaining: Column) -> Column:
        length = read_uint(remaining, 4, 2)
        return when((read_uint(remaining, 2, 2) == 0) & (length <= 254), length + 6)

    function_byte = read_uint("message", 7)
    return _split_messages(payloads, 8, message_size).select(
        *MESSAGE_KEY,
        read_uint("message", 0, 2).alias("transaction_no"),
        read_uint("message", 6).alias("unit_no"),
        function_byte.bitwiseAND(0x7F).alias("function_code"),
        (function_byte >= 0x80).alias("is_exception"),
        lower_hex(slice_bytes("message", 8)).alias("data_hex"),
        *keep,
    )


def decode_enip(payloads: DataFrame) -> DataFrame:
    """Return one row per EtherNet/IP encapsulation message with its command, session handle, status and data."""
    return _split_messages(
        payloads,
        ENIP_HEADER_BYTES,
        lambda remaining: read_uint_le(remaining, 2, 2) + ENIP_HEADER_BYTES,
    ).select(
        *MESSAGE_KEY,
        read_uint_le("message", 0, 2).alias("command_code"),
        read_uint_le("message", 4, 4).alias("session_handle"),
        read_uint_le("message", 8, 4).alias("status_code"),
        lower_hex(slice_bytes("message", ENIP_HEADER_BYTES)).alias("data_hex"),
    )


def _crc_of_byte(value: int) -> int:
    for _ in range(8):
        value = (value >> 1) ^ (DNP3_CRC_POLYNOMIAL if value & 1 else 0)
    return value


def _strip_crc(block: Column) -> Column:
    return slice_bytes(block, 0, F.length(block) - CRC_BYTES)


def _is_crc_valid(block: Column) -> Column:
    crc_table = expr(
        f"array({', '.join(str(_crc_of_byte(value)) for value in range(256))})"
    )

    def update_crc(crc: Column, byte: Column) -> Column:
        return shiftright(crc, 8).bitwiseXOR(
            get(crc_table, crc.bitwiseXOR(byte).bitwiseAND(0xFF))
        )

    crc = aggregate(
        read_uint_array(_strip_crc(block), 1), lit(0), update_crc
    ).bitwiseXOR(0xFFFF)
    return crc == read_uint_le(block, F.length(block) - CRC_BYTES, CRC_BYTES)


def decode_dnp3(payloads: DataFrame) -> DataFrame:
    """Return one row per DNP3 frame with its addresses and whether all its CRCs are valid.

    The function code and objects are populated only for frames that begin an application message.
    """

    def frame_size(remaining: Column) -> Column:
        user_data_length = read_uint(remaining, 2) - 5
        size = (
            DNP3_HEADER_BYTES
            + user_data_length
            + CRC_BYTES * ceil(user_data_length / DNP3_BLOCK_BYTES)
        )
        return when(
            (read_uint(remaining, 0, 2) == DNP3_START_MARKER) & (user_data_length >= 0),
            size,
        )

    block_pattern = f".{{2,{2 * (DNP3_BLOCK_BYTES + CRC_BYTES)}}}"
    hex_blocks = regexp_extract_all(
        F.hex(slice_bytes("message", DNP3_HEADER_BYTES)), lit(block_pattern), 0
    )
    frames = (
        _split_messages(payloads, DNP3_HEADER_BYTES, frame_size)
        .withColumn("blocks", transform(hex_blocks, lambda hex_block: unhex(hex_block)))
        .withColumn("user_data", concat_bytes(transform("blocks", _strip_crc)))
    )
    function_code = when(
        read_uint("user_data", 0).bitwiseAND(DNP3_FIRST_SEGMENT) != 0,
        read_uint("user_data", 2),
    )
    # Responses have two bytes of internal indications (IIN) between the function code and the objects.
    objects_offset = when(function_code >= DNP3_FIRST_RESPONSE, 5).when(
        function_code.isNotNull(), 3
    )
    return frames.select(
        *MESSAGE_KEY,
        read_uint_le("message", 6, 2).alias("source_address"),
        read_uint_le("message", 4, 2).alias("destination_address"),
        function_code.alias("function_code"),
        lower_hex(slice_bytes("user_data", objects_offset)).alias("object_hex"),
        forall(
            array_append("blocks", slice_bytes("message", 0, DNP3_HEADER_BYTES)),
            _is_crc_valid,
        ).alias("crc_ok"),
    )
