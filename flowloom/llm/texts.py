"""Arrow UDF helpers for text columns, and tokenization utilities shared by operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BLOCK_BYTES = 2**20

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
WORD_BYTES = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_WHITESPACE = re.compile(rb"\s")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_batches(func: Callable[..., list], return_type: str, *cols: Column) -> Column:
    """Call ``func`` with one Arrow array per column; it must return one value of DDL type ``return_type`` per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays):
        values = pa.array(func(*arrays), arrow_type)
        # Workers are reused and would otherwise hold their peak batch memory through all later stages.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return values

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(*cols)


def map_texts(
    func: Callable[[bytes], Any], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text, treating null as empty."""
    return map_batches(
        lambda texts: [func(value.as_py()) for value in texts],
        return_type,
        encode_utf8(text),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def iter_word_blocks(data: bytes) -> Iterator[list[bytes]]:
    """Split on ASCII whitespace and yield the words in non-empty blocks of bounded size."""
    start = 0
    while start < len(data):
        separator = _WHITESPACE.search(data, start + BLOCK_BYTES)
        end = separator.start() if separator else len(data)
        if words := data[start:end].split():
            yield words
        start = end


def normalize_whitespace(data: bytes) -> str:
    """Join the words with single spaces and pad both ends, so that a space marks every word boundary."""
    return b" ".join([b"", *map(b" ".join, iter_word_blocks(data)), b""]).decode(
        errors="replace"
    )


def find_word_spans(text: str) -> np.ndarray:
    """Return one row of (start, end) character offsets per word, tokenizing with :data:`WORD_BYTES`."""
    normalized = text.encode().translate(WORD_BYTES).decode()
    in_word = np.frombuffer(f" {normalized} ".encode("utf-32-le"), np.uint32) != ord(
        " "
    )
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
