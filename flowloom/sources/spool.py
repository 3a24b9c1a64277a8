"""Read and write spool directories of JSON Lines files: ``<spool>/<sensor dir>/flow.<time>-<part>.json``.

Each sensor directory is named with either the plain sensor ID or a Hive-style partition (``sid=<escaped name>``).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    replace,
    substr,
    substring_index,
    translate,
    try_url_decode,
    when,
    xxhash64,
)

from flowloom.functions.times import format_utc_millis
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.storage import Storage, escape_glob
from flowloom.sources.tables import materialize_with_metric

FILE_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S"
MAX_RECORDS_PER_HOURLY_FILE = 1_000_000

# By default, the file stream source ignores files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The directory name Spark uses for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def spool_pattern(spool_dir: str) -> str:
    """Return the glob pattern that matches the flow files of all sensors in a spool."""
    return f"{escape_glob(spool_dir)}/*/flow*.json"


def _percent_decode(text: Column) -> Column:
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def file_columns(
    sensor_id: str | None, uri_column: str = "_metadata.file_path"
) -> list[Column]:
    """Derive ``sid``, ``file_name`` and ``file_path`` from a file URI.

    If ``sensor_id`` is None, ``sid`` is parsed from the parent directory name.
    """
    path = col(uri_column)
    dir_name = _percent_decode(substring_index(substring_index(path, "/", -2), "/", 1))
    parsed_sensor_id = (
        when(~dir_name.startswith("sid="), dir_name)
        .when(dir_name == f"sid={HIVE_DEFAULT_PARTITION}", "")
        .otherwise(_percent_decode(substr(dir_name, lit(len("sid=") + 1))))
    )
    return [
        (parsed_sensor_id if sensor_id is None else lit(sensor_id)).alias("sid"),
        _percent_decode(substring_index(path, "/", -1)).alias("file_name"),
        _percent_decode(path).alias("file_path"),
    ]


def _select_line_columns(text_df: DataFrame, sensor_id: str | None) -> DataFrame:
    return text_df.select(*file_columns(sensor_id), col("value").alias("json_line"))


def read_spool(
    spark: SparkSession, pattern: str | Sequence[str], sensor_id: str | None = None
) -> DataFrame:
    """Read matching files as one (sid, file_name, file_path, json_line) row per line, including blank lines.

    A single glob may match nothing, e.g. for an empty spool. If a list is passed, every entry must exist.
    """
    patterns = list(
        filter(Storage(spark).matches, [pattern])
        if isinstance(pattern, str)
        else pattern
    )
    text_df = spark.read.schema("value string").text(
        patterns, lineSep="\n", recursiveFileLookup=True
    )
    return _select_line_columns(text_df, sensor_id)


def read_spool_stream(
    spark: SparkSession, pattern: str, sensor_id: str | None, files_per_batch: int
) -> DataFrame:
    """Streaming version of :func:`read_spool`. Files must be created atomically and never modified."""
    reader = spark.readStream.schema("value string").options(
        maxFilesPerTrigger=files_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return _select_line_columns(
        reader.text(pattern, lineSep="\n", recursiveFileLookup=True), sensor_id
    )


def write_spool(
    documents: DataFrame, spool_dir: str, batch_id: BatchId | str | None = None
) -> None:
    """Append documents (``sid`` plus the JSON fields) to a spool as new flow files named with the current time."""
    append_once(
        documents,
        spool_dir,
        batch_id,
        ["sid"],
        "json",
        f"flow.{datetime.now(timezone.utc):{FILE_TIMESTAMP_FORMAT}}",
    )


def hour_partition_value(time_column: str) -> Column:
    """Format a timestamp as its UTC hour partition value, such as ``2024-03-10T09``."""
    return translate(substring_index(format_utc_millis(time_column), ":", 1), " ", "T")


def write_hourly_json(
    records: DataFrame,
    time_column: str,
    folder: str,
    file_prefix: str,
    batch_id: BatchId | str | None = None,
) -> None:
    """Append records as JSON Lines files ``hour=<hour>/<file_prefix>-<part>.json``, splitting large partitions."""
    materialized_df, (row_count, hour_count) = materialize_with_metric(
        records.withColumn("hour", hour_partition_value(time_column)),
        expr("struct(count(*), approx_count_distinct(hour))"),
    )
    if row_count:
        parallelism = records.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            math.ceil(row_count / MAX_RECORDS_PER_HOURLY_FILE),
            min(hour_count, parallelism),
        )
        # Range partitioning keeps a low-volume hour in one file and splits a skewed hour across tasks.
        repartitioned_df = materialized_df.repartitionByRange(
            num_partitions, "hour", xxhash64(*records.columns)
        )
        append_once(
            repartitioned_df,
            folder,
            batch_id,
            ["hour"],
            "json",
            file_prefix,
            _JSON_TIMESTAMP_OPTIONS,
        )


def read_hourly_json(
    spark: SparkSession, folder: str, schema: str, hours: Iterable[str] | None = None
) -> DataFrame:
    """Read the output of :func:`write_hourly_json`, optionally limited to the given hour partitions."""
    requested_paths = (
        [folder] if hours is None else [f"{folder}/hour={hour}" for hour in hours]
    )
    existing_paths = [
        escape_glob(path) for path in filter(Storage(spark).exists, requested_paths)
    ]
    return spark.read.schema(schema).json(
        existing_paths, mode="FAILFAST", recursiveFileLookup=True
    )
