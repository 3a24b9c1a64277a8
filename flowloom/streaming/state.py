"""Keyed state store for streaming jobs that process micro-batches with batch DataFrame operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, desc, lit, rank, struct, xxhash64

from flowloom.operators.scaling import LookupTable, estimate_row_bytes
from flowloom.sources.sinks import BatchId
from flowloom.sources.tables import materialize_with_metric
from flowloom.sources.versioned import VersionStore

LAYERS_PER_COMPACTION = 4

# Lookups of up to this many keys are also pushed down as a scan filter, so Parquet can skip non-matching pages.
MAX_PUSHDOWN_KEYS = 1000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 200}


class KeyedState(VersionStore):
    """Log-structured state store in which each batch shuffles and writes only the rows of affected keys.

    Each batch appends a layer sorted by key hash, and the latest layer containing a key holds its current
    rows. Locating that layer reads only hashes. Keys with the same hash are fetched and rewritten together,
    so hash collisions are safe. Layers are compacted once the combined size of the newer ones reaches that
    of an older one, which keeps the layer count logarithmic and purges obsolete rows.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, root)
        self._schema = f"{schema}, key_hash bigint, layer bigint, is_row boolean"
        self._key_hash = xxhash64(*keys).alias("key_hash")

    def read(self) -> DataFrame:
        """Return the current rows for all keys."""
        return _get_data_rows(
            _get_latest_per_key(self._read(self.current.folders, self._schema))
        )

    def fetch(
        self,
        keys_df: DataFrame,
        due_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current rows for keys in ``keys_df`` or selected by ``due_filter``; may include extra keys."""
        state_df = self._read(self.current.folders, self._schema)
        if not self.current.folders:
            return _get_data_rows(state_df)
        requested_hashes = keys_df.select(self._key_hash)
        if due_filter:
            requested_hashes = requested_hashes.union(
                due_filter(state_df).select("key_hash")
            )
        key_lookup = LookupTable.of(requested_hashes.distinct())
        literals = [
            f"{key_hash}L"
            for (key_hash,) in key_lookup.rows.take(MAX_PUSHDOWN_KEYS + 1)
        ]
        predicate = (
            f"key_hash IN ({', '.join(literals) or 'NULL'})"
            if len(literals) <= MAX_PUSHDOWN_KEYS
            else "true"
        )
        matches = key_lookup.join_to(
            state_df.filter(predicate).select("key_hash", "layer"),
            ["key_hash"],
            "left_semi",
        )
        latest_layers = matches.groupBy("key_hash").agg(F.max("layer").alias("layer"))
        metrics = struct(F.sum(estimate_row_bytes(latest_layers)), collect_set("layer"))
        key_index, (size_bytes, layer_ids) = materialize_with_metric(
            latest_layers, metrics
        )
        folders_to_read = [
            folder
            for folder, (layer_id, _) in self.current.folders.items()
            if layer_id in layer_ids
        ]
        rows = self._read(folders_to_read, self._schema).filter(predicate)
        return _get_data_rows(
            LookupTable(key_index, size_bytes or 0).join_to(
                rows, ["key_hash", "layer"], "left_semi"
            )
        )

    def update(
        self, fetched_df: DataFrame, updated_df: DataFrame, batch_id: BatchId
    ) -> None:
        """Replace the rows returned by :meth:`fetch` with ``updated_df``, which may also contain new keys."""
        layer_id = self.current.number + 1
        # A tombstone hides a key's older rows even if the update has no rows for that key.
        tombstones = fetched_df.select(self._key_hash, lit(False).alias("is_row"))
        rows = updated_df.select("*", self._key_hash, lit(True).alias("is_row"))
        changes = rows.unionByName(tombstones, allowMissingColumns=True).hint(
            "rebalance"
        )
        layers = [*self.current.folders.items(), *self._layer(changes, layer_id)]

        sizes = [size for _, (_, size) in layers]
        merge_starts = (
            i
            for i in range(len(sizes) - LAYERS_PER_COMPACTION + 1)
            if sizes[i] <= sum(sizes[i + 1 :])
        )
        if (merge_start := next(merge_starts, None)) is not None:
            merged = _get_latest_per_key(
                self._read(dict(layers[merge_start:]), self._schema)
            )
            layers[merge_start:] = self._layer(
                merged if merge_start else merged.filter("is_row"), layer_id
            )
        self._publish(dict(layers), batch_id)

    def _layer(
        self, rows: DataFrame, layer_id: int
    ) -> list[tuple[str, tuple[int, int]]]:
        """Write a layer and return ``[(folder, (layer_id, row_count))]``, or an empty list if it has no rows."""
        sorted_rows = rows.withColumn(
            "layer", lit(layer_id).cast("bigint")
        ).sortWithinPartitions("key_hash")
        folder, row_count = self._write(sorted_rows, count("*"), **_SMALL_PAGE_OPTIONS)
        return [(folder, (layer_id, row_count))] if row_count else []


def _get_latest_per_key(state_df: DataFrame) -> DataFrame:
    layer_rank = rank().over(Window.partitionBy("key_hash").orderBy(desc("layer")))
    return state_df.withColumn("age", layer_rank).filter("age = 1").drop("age")


def _get_data_rows(state_df: DataFrame) -> DataFrame:
    return state_df.filter("is_row").drop("key_hash", "layer", "is_row", "folder")
