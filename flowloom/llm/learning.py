"""Shared utilities for the text classifiers: n-gram feature hashing and bounded training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, octet_length, xxhash64

from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize

WINDOW_SYMBOLS = 2**20

# Texts larger than this fraction of the byte budget are excluded so they cannot dominate the sample.
MAX_EXAMPLE_FRACTION = 0.1

# Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def sigmoid(logits):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def count_ngrams(
    symbols: np.ndarray, max_n: int, bits: int, salt: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams of length 1 to ``max_n`` into ``2**bits`` features; return the observed features and counts."""

    def hash_chunk(start: int) -> np.ndarray:
        states = [
            np.full(min(WINDOW_SYMBOLS, len(symbols) - start), salt << 24, np.uint32)
        ]
        for offset in range(start, start + max_n):
            next_symbols = symbols[offset : offset + WINDOW_SYMBOLS]
            states.append(
                (states[-1][: len(next_symbols)] + next_symbols) * _HASH_MULTIPLIER
            )
        return (np.concatenate(states[1:]) >> (32 - bits)).view(np.int32)

    if len(symbols) <= WINDOW_SYMBOLS:
        return np.unique(hash_chunk(0), return_counts=True)
    counts = sum(
        np.bincount(hash_chunk(start), minlength=2**bits)
        for start in range(0, len(symbols), WINDOW_SYMBOLS)
    )
    features = np.flatnonzero(counts).astype(np.int32)
    return features, counts[features]


def sample_stratified(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` non-empty, untruncated examples (text, label) totaling at most ``max_bytes``.

    Each label gets a roughly equal quota so that rare labels are represented. Examples are selected
    by a content hash, returned as ``draw``, so the sample is deduplicated and independent of input
    order and partitioning.
    """
    label_counts = LookupTable.of(
        df.filter("label IS NOT NULL")
        .groupBy("label")
        .agg(count("*").alias("label_rows"))
    )
    quota = max_rows / max(label_counts.rows.count(), 1)
    max_text_bytes = int(max_bytes * MAX_EXAMPLE_FRACTION)
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    sampled_df = materialize(
        label_counts.join_to(df, ["label"])
        .filter(
            (uniform_hash <= quota / col("label_rows"))
            & octet_length("text").between(1, max_text_bytes)
        )
        .select(xxhash64("text", "label").alias("draw"), "text", "label")
        .dropDuplicates(["draw"])
    )
    sizes = (
        sampled_df.select("draw", octet_length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    selected_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_bytes
    ]
    return (
        sampled_df.filter(col("draw") <= int(selected_hashes[-1]))
        if len(selected_hashes)
        else sampled_df.limit(0)
    )


def collect_sample(sample: DataFrame) -> dict[str, list]:
    """Collect a bounded sample as one list per column, in deterministic order. Arrays become NumPy views."""
    table = sample.toArrow()
    sort_order = np.argsort(table["draw"].to_numpy())

    def to_ordered_list(column: pa.ChunkedArray) -> list:
        cells = (
            [cell.values.to_numpy() for cell in column]
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        return [cells[row] for row in sort_order]

    return {name: to_ordered_list(table[name]) for name in table.column_names}
