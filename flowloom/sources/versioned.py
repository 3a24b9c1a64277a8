"""Versioned Parquet tables that support batch upserts."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr, lit

from flowloom.sources.sinks import BatchId
from flowloom.sources.storage import Storage, escape_glob
from flowloom.sources.tables import materialize_with_metric


@dataclass(frozen=True)
class Manifest:
    """A version's data directories and their metadata, the latest batch per series, and writer-defined metadata."""

    number: int = 0
    folders: dict[str, Any] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionStore:
    """Stores immutable data directories and commits each version as a small manifest listing the active ones.

    Commits are atomic, so readers see either the old or the new version, and each batch is applied
    exactly once. Only one writer may be active at a time. A writer deletes its own directories once
    they are two versions out of date, but never those of earlier runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._storage = Storage(spark)
        self._root = self._storage.qualify(root)
        self._outdated: deque[list[str]] = deque()
        self._written: set[str] = set()
        manifest_files = self._storage.children(f"{self._root}/versions")
        self.current = (
            Manifest(**json.loads(self._storage.read_text(manifest_files[-1].path)))
            if manifest_files
            else Manifest()
        )

    def includes(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been committed."""
        return batch_id.number <= self.current.batches.get(batch_id.series, -1)

    def _write(
        self, rows: DataFrame, metric: Column, **options: int
    ) -> tuple[str, Any]:
        """Write rows to a new directory, adding its name as the ``folder`` column. Return the name and metric value."""
        path = self._storage.new_folder(f"{self._root}/data", "rows")
        observation = Observation()
        folder_name = path.rpartition("/")[2]
        observed_df = rows.withColumn("folder", lit(folder_name)).observe(
            observation, metric.alias("measure")
        )
        observed_df.write.options(**options).parquet(path)
        self._written.add(folder_name)
        return folder_name, observation.get["measure"]

    def _read(self, folders: Iterable[str], schema: str) -> DataFrame:
        paths = [escape_glob(f"{self._root}/data/{name}") for name in folders]
        df = self._spark.read.schema(f"{schema}, folder string").parquet(*paths)
        return df if paths else df.limit(0)

    def _publish(
        self,
        folders: dict[str, Any],
        batch_id: BatchId | None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        old_manifest = self.current
        batches = old_manifest.batches | (
            {batch_id.series: batch_id.number} if batch_id else {}
        )
        new_manifest = Manifest(
            old_manifest.number + 1,
            folders,
            batches,
            old_manifest.notes if notes is None else notes,
        )
        self._storage.write_text(
            self._version_file(new_manifest), json.dumps(asdict(new_manifest))
        )
        unreferenced = (old_manifest.folders.keys() | self._written) - folders.keys()
        self.current, self._written = new_manifest, set()
        self._outdated.append(
            [
                self._version_file(old_manifest),
                *(f"{self._root}/data/{name}" for name in unreferenced),
            ]
        )
        if len(self._outdated) > 2:
            for path in filter(self._storage.made, self._outdated.popleft()):
                self._storage.remove(path)

    def _version_file(self, manifest: Manifest) -> str:
        return f"{self._root}/versions/{manifest.number:012d}.json"


class VersionedTable(VersionStore):
    """A table partitioned by the integer SQL expression ``part_by``. Updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, root: str, schema: str, part_by: str = "0"):
        super().__init__(spark, root)
        self._schema = f"{schema}, part bigint"
        self._part = expr(part_by).cast("bigint")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        folder_by_part = {
            part: folder
            for folder, part_ids in self.current.folders.items()
            for part in part_ids
        }
        selected_parts = sorted(
            folder_by_part if partitions is None else folder_by_part.keys() & partitions
        )
        df = self._read(
            sorted({folder_by_part[part] for part in selected_parts}), self._schema
        )
        if selected_parts:
            # The first predicate prunes row groups. The second excludes partitions superseded by a newer directory.
            locations = ", ".join(
                f"'{folder_by_part[part]} {part}'" for part in selected_parts
            )
            df = df.filter(
                f"part IN ({', '.join(map(str, selected_parts))}) AND concat(folder, ' ', part) IN ({locations})"
            )
        return df.drop("part", "folder")

    def replace(
        self,
        rows: DataFrame,
        batch_id: BatchId | None,
        partitions: Collection[int] = (0,),
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Overwrite ``partitions``, and any other partitions present in ``rows``, and commit a new version."""
        sorted_df = rows.withColumn("part", self._part).sortWithinPartitions("part")
        new_folder, written_parts = self._write(sorted_df, collect_set("part"))
        replaced_parts = {*partitions, *written_parts}
        folders = {
            folder: set(part_ids) - replaced_parts
            for folder, part_ids in self.current.folders.items()
        } | {new_folder: written_parts}
        self._publish(
            {
                folder: sorted(part_ids)
                for folder, part_ids in folders.items()
                if part_ids
            },
            batch_id,
            notes,
        )

    def upsert(
        self,
        changes: DataFrame,
        batch_id: BatchId,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> bool:
        """Merge a batch into the table unless it was already committed. Return whether it was merged.

        ``merge_fn`` receives the union of ``changes`` and the existing rows of the affected partitions,
        and must return one row per key.
        """
        if self.includes(batch_id):
            return False
        changes, partitions = materialize_with_metric(changes, collect_set(self._part))
        self.replace(
            merge_fn(self.read(partitions).unionByName(changes)), batch_id, partitions
        )
        return True
