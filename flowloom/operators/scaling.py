"""Join, window and ranking utilities for large and skewed datasets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from flowloom.sources.tables import materialize_with_metric

# Session config key for the maximum size, in bytes, of a lookup table that may be broadcast.
BROADCAST_LIMIT_SETTING = "spark.flowloom.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 256 * 2**20
MAX_HOT_KEYS = 1000
SALTS_PER_TASK = 8
RANKING_BUCKETS = 1024


def _size_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "8",
                *(
                    _size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({value_sql}, 16L, (total, item) -> total + {_size_sql('item', data_type.elementType)}), 8)"
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({value_sql}) + 12, 8)"
    return "8"


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the uncompressed in-memory size of each row in bytes."""
    return expr(
        " + ".join(
            [
                "32L",
                *(
                    _size_sql(f"`{field.name}`", field.dataType)
                    for field in rows.schema
                ),
            ]
        )
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup with one row per join key, and its estimated size; the fact side may have hot keys."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> LookupTable:
        """Materialize the DataFrame and estimate its size in bytes."""
        materialized, size_bytes = materialize_with_metric(
            rows, F.sum(estimate_row_bytes(rows))
        )
        return cls(materialized, size_bytes or 0)

    @property
    def is_small(self) -> bool:
        """Whether the estimated size is within the session's broadcast limit."""
        return self.size <= int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    def join_to(
        self, facts: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join to ``facts`` (inner, left, semi or anti), broadcasting the lookup if it is small and salting hot keys otherwise."""
        if self.is_small:
            return facts.join(broadcast(self.rows), list(join_keys), how)
        return _salted_join(facts, self.rows, join_keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Join with salting on keys that exceed the average rows per partition, replicating only their lookup rows.

    A sketch detects the hot keys in one extra pass. That pass is impossible on a streaming DataFrame, where
    only the null key is salted, which is why the services join inside their micro-batches.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = SALTS_PER_TASK * num_partitions
    key_hash = xxhash64(*join_keys)
    if facts.isStreaming:
        is_hot = isnull(join_keys[0])
    else:
        sketch = call_function("approx_top_k", key_hash, lit(MAX_HOT_KEYS))
        row_count, frequent_keys = facts.select(count("*"), sketch).first()
        is_hot = key_hash.isin(
            [
                key["item"]
                for key in frequent_keys
                if key["count"] * num_partitions > row_count
            ]
        )
    # Salting by input partition ID also distributes exact duplicates and is stable across task retries.
    salted_facts = facts.withColumn(
        "salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated_lookup = lookup.withColumn(
        "salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*join_keys, "salt"], how
    ).drop("salt")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new, expensive columns through a generator so that downstream filters do not recompute them.

    The columns must be built-in expressions; Spark prunes the wrong columns when a generator contains a Python UDF.
    """
    return rows.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    """Sum ``value`` over all preceding rows, returning 0 for the first row."""
    return coalesce(F.sum(value).over(preceding_rows_frame(window)), lit(0))


def top_k_per_group(
    rows: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark applies the window group limit before the shuffle, so each task shuffles at most ``k`` rows
    per group, regardless of group size. This only happens for ``k`` up to a threshold; above it, each
    group is first ranked within salted buckets to the same effect.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*order_by)
        )
        return candidates.withColumn("rank_no", row_number).filter(col("rank_no") <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = rows.withColumn(
            "share", pmod(xxhash64(*rows.columns), lit(RANKING_BUCKETS))
        )
        rows = rank_and_limit(salted, [*group_keys, "share"]).drop("share", "rank_no")
    return rank_and_limit(rows, group_keys)
