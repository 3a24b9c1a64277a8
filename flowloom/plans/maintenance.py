"""Table maintenance jobs: partitioning, retention, compaction and prefix lookup tables."""

from __future__ import annotations

import logging
import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from flowloom.functions.times import utc_date
from flowloom.operators.prefixes import parse_networks, with_parent_networks
from flowloom.sources.sinks import BatchId, FileConsumer, append_once
from flowloom.sources.storage import CleanupCallback, Storage, escape_glob
from flowloom.sources.tables import save_table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20
FILES_PER_COMPACTION = 10_000


def append_by_date(flows: DataFrame, table: str, batch: str | None = None) -> DataFrame:
    """Append flows to a table partitioned by ``flow_date``, their UTC start date, and return the table.

    Rows are rebalanced first, so unordered input yields few files and a skewed date is still split across tasks.
    """
    dated = flows.withColumn("flow_date", utc_date("stime"))
    append_once(
        dated.hint("rebalance", "flow_date"), table, batch, partition_by=["flow_date"]
    )
    return flows.sparkSession.read.schema(dated.schema).parquet(escape_glob(table))


def expire_date_partitions(
    spark: SparkSession,
    table: str,
    as_of: date,
    cleanup: CleanupCallback,
    days: int = 7,
) -> list[date]:
    """Expire partitions older than the ``days`` ending on ``as_of`` and return their dates. No rows are read."""
    if days < 1:
        raise ValueError("at least one day must be kept")
    partitions = _list_date_partitions(Storage(spark), table)
    expired = [day for day in partitions if day <= as_of - timedelta(days=days)]
    for day in expired:
        cleanup(partitions[day])
    return expired


def compact_date_partitions(
    spark: SparkSession,
    table: str,
    cleanup: CleanupCallback,
    target_bytes: int = TARGET_FILE_BYTES,
) -> int:
    """Compact each partition's small files if that at least halves their count; return the number replaced.

    Processes one partition and one bounded group of files at a time. New files are written before the
    old ones are cleaned up. A crash in between loses no data, but leaves duplicate rows until the next
    run completes the swap. Ingest can keep appending concurrently.
    """
    storage = Storage(spark)

    def list_file_sizes(*paths: str) -> DataFrame:
        return (
            spark.read.format("binaryFile")
            .load([escape_glob(path) for path in paths])
            .select("path", "length")
        )

    def rewrite_files(paths: list[str], batch: BatchId) -> None:
        folder = paths[0].rpartition("/")[0]
        # The partition may have expired since an interrupted run claimed its files.
        if storage.exists(folder):
            df = spark.read.options(basePath=table, mergeSchema=True).parquet(
                *map(escape_glob, paths)
            )
            num_output_files = math.ceil(
                list_file_sizes(*paths).select(F.sum("length")).first()[0]
                / target_bytes
            )
            append_once(
                df.coalesce(num_output_files),
                table,
                batch,
                partition_by=df.columns[-1:],
            )

    def select_files_to_compact(folder: str) -> list[str]:
        small_files = list_file_sizes(folder).filter(col("length") < target_bytes / 2)
        files = small_files.orderBy("length").limit(FILES_PER_COMPACTION).collect()
        should_compact = len(files) >= 2 * math.ceil(
            sum(file.length for file in files) / target_bytes
        )
        return [file.path for file in files] if should_compact else []

    consumer = FileConsumer(spark, f"{table}/_compactions", rewrite_files, cleanup)
    consumer.resume()
    replaced_count = 0
    for folder in _list_date_partitions(storage, table).values():
        while paths := select_files_to_compact(folder):
            consumer.consume(paths)
            replaced_count += len(paths)
            if len(paths) < FILES_PER_COMPACTION:
                break
    return replaced_count


def _list_date_partitions(storage: Storage, table: str) -> dict[date, str]:
    partitions = [entry for entry in storage.children(table) if "_date=" in entry.name]
    return {
        date.fromisoformat(entry.name.partition("=")[2]): entry.path
        for entry in partitions
    }


def publish_prefix_ranges(prefixes: DataFrame, folder: str) -> DataFrame:
    """Validate a prefix table, then save and return it as address ranges with attributes and parent networks.

    Invalid networks are logged and dropped. Duplicate networks raise an error, even if their notation differs.
    """
    networks = parse_networks(prefixes).groupBy(
        "is_valid", "ip_version", "first_key", "prefix_len"
    )
    counts = networks.agg(count("*").alias("rows"), F.min("network").alias("example"))
    summary = counts.selectExpr(
        "sum(IF(is_valid, 0, rows))", "min(IF(is_valid AND rows > 1, example, NULL))"
    )
    invalid_count, duplicate_network = summary.first()
    if duplicate_network:
        raise ValueError(f"network {duplicate_network} comes more than once")
    if invalid_count:
        log.warning("%d networks are not valid CIDR and are left out", invalid_count)
    return save_table(with_parent_networks(prefixes), folder)
