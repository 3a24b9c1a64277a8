"""Idempotent appends to plain directories, so retries and restarts never duplicate rows."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from flowloom.sources.storage import CleanupCallback, Storage, task_attempt_path

CLEANUP_THREADS = 16


@dataclass(frozen=True)
class BatchId:
    """The ID of a batch in a series, such as a stream's micro-batches. A standalone named batch is its own series.

    Only the latest batch in a series is ever retried, so one high-water mark per series is enough to track progress.
    """

    series: str
    number: int = 0

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.series):
            raise ValueError(
                f"a batch name has letters, digits, dots, dashes and underscores, unlike {self.series!r}"
            )

    def __str__(self) -> str:
        return f"{self.series}-{self.number}"

    @classmethod
    def first(cls) -> BatchId:
        """Return the first batch ID of a new, uniquely named series."""
        return cls(uuid.uuid4().hex)


def append_once(
    df: DataFrame,
    folder: str,
    batch_id: BatchId | str | None = None,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    file_prefix: str = "part",
    options: Mapping[str, str] | None = None,
) -> None:
    """Append ``df`` to ``folder`` unless the batch is already committed. Without ``batch_id``, every call appends.

    Rows are written to a hidden staging directory, the series' single commit marker is renamed to record
    that the write is complete, and only then does the Hadoop committer publish the files. Readers therefore
    see only complete files, and a retry after a crash finishes the pending commit instead of writing again.
    """
    storage = Storage(df.sparkSession)
    batch_id = BatchId(batch_id) if isinstance(batch_id, str) else batch_id
    commit_marker = (
        next(iter(storage.children(f"{folder}/_batches/{batch_id.series}")), None)
        if batch_id
        else None
    )
    if commit_marker:
        last_batch_number, attempt, row_count = map(int, commit_marker.name.split("-"))
        if row_count and storage.exists(task_attempt_path(folder, attempt)):
            storage.commit_attempt(folder, attempt)
        if last_batch_number >= batch_id.number:
            return

    attempt = storage.new_attempt(folder)
    observation = Observation()
    hadoop_conf = {
        "mapreduce.output.basename": file_prefix,
        # The staging directory has no readers, so tasks can commit their files directly to it.
        "mapreduce.fileoutputcommitter.algorithm.version": "2",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **hadoop_conf, **(options or {})
    )
    writer.format(file_format).partitionBy(*partition_by).save(
        f"{task_attempt_path(folder, attempt)}/rows"
    )
    row_count = observation.get["rows"]
    if batch_id:
        new_marker_path = f"{folder}/_batches/{batch_id.series}/{batch_id.number}-{attempt}-{row_count}"
        if commit_marker:
            storage.move(commit_marker.path, new_marker_path)
        else:
            storage.write_text(new_marker_path, "")
    # Skip empty writes, or a long-running job would leave an empty file for every empty micro-batch.
    if row_count:
        storage.commit_attempt(folder, attempt)
    storage.remove(task_attempt_path(folder, attempt))


class FileConsumer:
    """Stores batches of files and then cleans up the source files, recovering from a crash at any point.

    Each batch gets a write-ahead entry in ``journal_dir``, whose file name records the processing stage.
    ``store(paths, batch_id)`` must be idempotent per batch, like :func:`append_once`. Use only one
    consumer per journal at a time. The consumer deletes its own journal entries once they are stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        journal_dir: str,
        store: Callable[[list[str], BatchId], None],
        cleanup: CleanupCallback,
    ):
        self._storage = Storage(spark)
        self._journal = journal_dir
        self._store = store
        self._retire = cleanup
        self._batch, self._stage = BatchId.first(), "done"
        for entry in self._storage.children(journal_dir)[-1:]:
            batch_number, series, self._stage = entry.name.split(".")
            self._batch = BatchId(series, int(batch_number))

    def resume(self) -> list[BatchId]:
        """Finish the pending batch and return its ID in a list, or an empty list if none is pending."""
        if self._stage == "done":
            return []
        paths = json.loads(self._storage.read_text(self._note(self._stage)))
        if self._stage == "claimed":
            self._store(paths, self._batch)
            self._advance_to("stored")
        with ThreadPoolExecutor(CLEANUP_THREADS) as pool:
            list(pool.map(self._retire_if_present, paths))
        self._advance_to("done")
        return [self._batch]

    def consume(self, paths: Sequence[str]) -> BatchId:
        """Store ``paths`` as the next batch, then clean them up. Any pending batch must be resumed first."""
        stale_entry_path = self._note("done")
        self._batch = BatchId(self._batch.series, self._batch.number + 1)
        self._storage.write_text(self._note("claimed"), json.dumps(list(paths)))
        self._stage = "claimed"
        if self._storage.made(stale_entry_path):
            self._storage.remove(stale_entry_path)
        self.resume()
        return self._batch

    def _note(self, stage: str) -> str:
        return f"{self._journal}/{self._batch.number:012d}.{self._batch.series}.{stage}"

    def _advance_to(self, stage: str) -> None:
        self._storage.move(self._note(self._stage), self._note(stage))
        self._stage = stage

    def _retire_if_present(self, path: str) -> None:
        if self._storage.exists(path):
            self._retire(path)
