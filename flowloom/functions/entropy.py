"""Payload byte entropy, used to distinguish plaintext from compressed or encrypted traffic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import LongType

# Payloads per histogram block, sized so that the counts fit in the CPU cache.
BLOCK_ROWS = 256


def byte_entropy(payload: Column | str) -> Column:
    """Compute Shannon byte entropy in units of 1/32 bit, capped at 255. Return 0 for a null or empty payload."""
    return arrow_udf(_compute_batch_entropy, LongType())(coalesce(payload, lit(b"")))


def _compute_batch_entropy(payloads: pa.Array) -> pa.Array:
    payloads = payloads.cast(pa.large_binary())
    _, offset_buffer, data_buffer = payloads.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(payloads) + 1, payloads.offset * 8
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)
    entropy_bits = np.zeros(len(payloads))
    for start in range(0, len(payloads), BLOCK_ROWS):
        block_offsets = offsets[start : start + BLOCK_ROWS + 1]
        sizes = np.diff(block_offsets)
        counts = np.bincount(
            np.repeat(np.arange(len(sizes)) * 256, sizes)
            + data[block_offsets[0] : block_offsets[-1]]
        )
        nonzero_bins = np.flatnonzero(counts)
        probabilities = counts[nonzero_bins] / sizes[nonzero_bins >> 8]
        entropy_bits[start : start + len(sizes)] = np.bincount(
            nonzero_bins >> 8, -probabilities * np.log2(probabilities), len(sizes)
        )
    return pa.array(
        np.minimum(255, np.floor(32 * entropy_bits + 1e-9)).astype(np.int64)
    )
