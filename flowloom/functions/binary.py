"""Parse integers, strings and length-prefixed frames from binary columns. Offsets are zero-based."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrow_udf,
    concat,
    conv,
    decode,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from flowloom.functions.arrays import let

MAX_SLICE_LENGTH = 2**30
STRIDES = [4, 16, 64, MAX_SLICE_LENGTH]


def slice_bytes(
    data: Column | str, offset: Column | int, size: Column | int = MAX_SLICE_LENGTH
) -> Column:
    """Return up to ``size`` bytes starting at ``offset``."""
    return substring(data, offset + 1, size)


def read_uint(data: Column | str, offset: Column | int, size: int = 1) -> Column:
    """Read an unsigned big-endian integer as an int (up to three bytes) or a bigint.

    Return null if ``offset`` is past the end of the data. A truncated integer is decoded from the
    available bytes, so callers must validate lengths.
    """
    return _from_hex(F.hex(slice_bytes(data, offset, size)), size)


def read_uint_le(data: Column | str, offset: Column | int, size: int) -> Column:
    """Read an unsigned little-endian integer; see :func:`read_uint`."""
    return _from_hex(
        F.hex(
            concat(*[slice_bytes(data, offset + i, 1) for i in reversed(range(size))])
        ),
        size,
    )


def _from_hex(hex_digits: Column, size: int) -> Column:
    return conv(hex_digits, 16, 10).cast("int" if size < 4 else "bigint")


def read_uint_array(data: Column, size: int) -> Column:
    """Read consecutive unsigned big-endian integers of ``size`` bytes, ignoring an incomplete trailing value."""
    hex_chunks = regexp_extract_all(F.hex(data), lit(f".{{{2 * size}}}"), 0)
    return transform(hex_chunks, lambda hex_digits: _from_hex(hex_digits, size))


def read_length_prefixed_field(
    data: Column | str, offset: Column | int, prefix_size: int
) -> Column:
    """Read the field that follows a big-endian length prefix of ``prefix_size`` bytes (at most three) at ``offset``."""
    return slice_bytes(data, offset + prefix_size, read_uint(data, offset, prefix_size))


def decode_latin1(data: Column | str) -> Column:
    """Decode bytes as Latin-1, one character per byte."""
    return decode(data, "ISO-8859-1")


def lower_hex(data: Column | str) -> Column:
    """Encode bytes or an integer as a lowercase hex string."""
    return lower(F.hex(data))


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binary values."""
    return aggregate(parts, lit(b""), lambda acc, part: concat(acc, part))


def split_frames(
    data: Column, min_size: int, get_frame_size: Callable[[Column], Column]
) -> Column:
    """Split binary data into consecutive length-delimited frames.

    ``get_frame_size`` takes the remaining bytes and returns the total size of the frame at their
    start, or null if no frame starts there. Return a struct with the complete ``frames`` and ``rest``,
    the unparsed bytes starting at the first malformed or truncated frame.
    """

    def build_state(frames: Column, rest: Column) -> Column:
        return let(
            rest,
            lambda remaining: struct(
                frames.alias("frames"),
                remaining.alias("rest"),
                get_frame_size(remaining).alias("size"),
            ),
        )

    def advance_if_valid_frame(state: Column, next_state: Column) -> Column:
        return when(
            state["size"].between(min_size, length(state["rest"])), next_state
        ).otherwise(state)

    def read_frame(state: Column, _: Column) -> Column:
        rest, size = state["rest"], state["size"]
        return advance_if_valid_frame(
            state,
            build_state(
                array_append(state["frames"], slice_bytes(rest, 0, size)),
                slice_bytes(rest, size),
            ),
        )

    def read_frame_batch(state: Column, max_frames: Column) -> Column:
        steps = array_repeat(lit(0), least(max_frames, length(state["rest"])))
        return advance_if_valid_frame(state, aggregate(steps, state, read_frame))

    # F.aggregate cannot exit early, so read frames in batches of increasing size to limit no-op iterations.
    return aggregate(
        lit(STRIDES), build_state(array().cast("array<binary>"), data), read_frame_batch
    )


def read_length_prefixed_fields(data: Column, prefix_sizes: Sequence[int]) -> Column:
    """Read consecutive fields whose big-endian length prefixes have the given sizes in bytes.

    Return a struct of ``fields`` (without their prefixes) and ``rest``, or null if any field is truncated.
    """

    def read_field(state: Column, prefix_size: Column) -> Column:
        rest = state["rest"]

        def build_next_state(field_size: Column) -> Column:
            fields = array_append(
                state["fields"], slice_bytes(rest, prefix_size, field_size)
            )
            next_state = struct(
                fields.alias("fields"),
                slice_bytes(rest, prefix_size + field_size).alias("rest"),
            )
            return when(field_size <= length(rest) - prefix_size, next_state)

        return let(
            conv(F.hex(slice_bytes(rest, 0, prefix_size)), 16, 10).try_cast("int"),
            build_next_state,
        )

    initial_state = struct(
        array().cast("array<binary>").alias("fields"), data.alias("rest")
    )
    return aggregate(lit(list(prefix_sizes)), initial_state, read_field)


def apply_decoder(
    decoder: Callable[[bytes], Any], result_type: str, data: Column | str
) -> Column:
    """Apply a Python decoder to a binary column as an Arrow UDF, decoding each distinct value once per batch."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def decode_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(map(decoder, encoded.dictionary.to_pylist()), arrow_type).take(
            encoded.indices
        )

    return arrow_udf(decode_batch, spark_type)(data)
