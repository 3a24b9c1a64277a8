"""Shared helpers for streaming jobs: file sources, triggers and micro-batch execution."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from datetime import timedelta

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowloom.functions.times import MILLISECOND
from flowloom.schemas import TABLE_SCHEMAS
from flowloom.sources.sinks import BatchId
from flowloom.sources.spool import UNLIMITED_FILE_AGE_OPTIONS
from flowloom.sources.storage import Storage, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming job.

    An ``interval`` of None processes the available files and then stops. ``max_bytes`` limits the
    micro-batch size of jobs that accept rows in any order. The meter, the caches and online scoring
    depend on event-time order, and files may overlap in time, so those jobs always read all pending
    files and process a backlog as a single distributed batch.
    """

    interval: timedelta | None = timedelta(seconds=10)
    max_bytes: int = 2**30

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.interval is None:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=format_interval(self.interval))


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's streaming options."""
    return f"{duration // MILLISECOND} milliseconds"


def read_table_stream(
    spark: SparkSession, pattern: str, table_name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files of any age from a directory or glob, using the named table's declared schema."""
    limit_options = {} if max_bytes is None else {"maxBytesPerTrigger": max_bytes}
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS, **limit_options
    )
    return reader.parquet(pattern, recursiveFileLookup=True)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    trigger: Pace,
    handler: Callable[[DataFrame, BatchId], None],
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for every micro-batch.

    A restart may replay the last batch with the same rows. Batch IDs include the unique query ID, so a
    handler that writes once per batch ID gets exactly-once semantics.
    """

    def handle_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = json.loads(
            Storage(batch_df.sparkSession).read_text(f"{checkpoint}/metadata")
        )["id"]
        with scratch_scope():
            handler(batch_df, BatchId(query_id, batch_number))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        handle_batch
    )
    return trigger.applied_to(writer).start()


def run_concurrently(spark: SparkSession, *steps: Callable[[], None]) -> None:
    """Run independent micro-batch steps concurrently, since small Spark jobs spend most of their time waiting."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()
