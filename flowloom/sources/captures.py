"""Read classic pcap files into one row per Ethernet frame.

Regardless of file size, tasks stream captures in chunks through PyArrow filesystems, which take their
credentials from the executors' environment.
"""

from __future__ import annotations

import io
import itertools
import math
import struct
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from flowloom.sources.spool import file_columns
from flowloom.sources.storage import Storage, arrow_location, escape_glob, list_files
from flowloom.sources.tables import materialize

# Maps each classic pcap magic number to the file's byte order and timestamp ticks per microsecond.
MAGIC_NUMBERS = {
    bytes.fromhex("a1b2c3d4"): (">", 1),
    bytes.fromhex("d4c3b2a1"): ("<", 1),
    bytes.fromhex("a1b23c4d"): (">", 1000),
    bytes.fromhex("4d3cb2a1"): ("<", 1000),
}
FILE_HEADER_BYTES = 24
LINK_TYPE_ETHERNET = 1

FRAMES_PER_BATCH = 10_000
REPARTITION_THRESHOLD_BYTES = 16 * 2**20
BYTES_PER_TASK = 128 * 2**20

# Metadata for one capture file. file_bytes is null if the file is missing.
CAPTURE_SCHEMA = "file_id bigint, sid string, file_name string, file_path string, file_bytes bigint, modified bigint"

FRAME_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sid": pa.string(),
        "frame_no": pa.int64(),
        "at": pa.int64(),
        "frame": pa.binary(),
        "fault": pa.string(),
        "file_name": pa.string(),
    }
)


def find_captures(
    spark: SparkSession,
    paths: Sequence[str],
    sensor_id: str | None = None,
    file_id: Column | None = None,
) -> DataFrame:
    """Expand files, directories or globs into a materialized DataFrame with one ``CAPTURE_SCHEMA`` row per file.

    Sensor IDs are derived as for spool files. ``file_id`` is an expression over ``file_name`` or ``file_path``
    that breaks ties between packets in the same microsecond; the default is a hash of the path.
    """
    return _load_capture_metadata(list_files(spark, paths), sensor_id, file_id)


def read_capture_list(
    spark: SparkSession,
    manifest_path: str,
    sensor_id: str | None = None,
    file_id: Column | None = None,
) -> DataFrame:
    """Like :func:`find_captures`, but read the paths from a manifest file with one capture per line.

    Paths are absolute or relative to the manifest's directory, and are deduplicated. Blank lines and
    lines starting with ``#`` are skipped.
    """
    qualified_path = Storage(spark).qualify(manifest_path)
    root = regexp_substr(lit(qualified_path), lit(r"\A[^:]+:(//[^/]*)?"))
    line = regexp_replace(trim("value"), r"\A(\w+):///", "$1:/")
    base = when(line.rlike(r"\A[\w+.-]+:/"), "").when(line.startswith("/"), root)
    path = concat(base.otherwise(qualified_path.rpartition("/")[0] + "/"), line)
    lines_df = spark.read.text(escape_glob(manifest_path)).where(
        (line != "") & ~line.startswith("#")
    )
    return _load_capture_metadata(
        lines_df.select(replace(path, lit("%"), lit("%25")).alias("uri")),
        sensor_id,
        file_id,
    )


def _load_capture_metadata(
    uris_df: DataFrame, sensor_id: str | None, file_id: Column | None
) -> DataFrame:
    def get_file_status(paths: pa.Array) -> pa.Array:
        file_infos = (
            fs.get_file_info(path)
            for fs, path in map(arrow_location, paths.to_pylist())
        )
        return pa.array(
            [[info.size, info.mtime_ns] for info in file_infos], pa.list_(pa.int64())
        )

    num_partitions = uris_df.sparkSession.sparkContext.defaultParallelism
    files_df = (
        uris_df.repartition(num_partitions, "uri")
        .distinct()
        .select(*file_columns(sensor_id, "uri"))
    )
    with_id_df = files_df.select(
        (xxhash64("file_path") if file_id is None else file_id).alias("file_id"), "*"
    )
    status_df = with_id_df.withColumn(
        "status", arrow_udf(get_file_status, "array<bigint>")("file_path")
    )
    return materialize(
        status_df.selectExpr(
            *with_id_df.columns, "status[0] AS file_bytes", "status[1] AS modified"
        )
    )


def read_frames(
    captures_df: DataFrame, threshold_bytes: int = REPARTITION_THRESHOLD_BYTES
) -> DataFrame:
    """Read the frames of the listed captures; see :func:`split_captures`.

    Record boundaries can only be found from the start of a file, so each file is read by a single task.
    Frames from files of at least ``threshold_bytes`` are then repartitioned to parallelize decoding,
    which is far more expensive.
    """
    size = coalesce("file_bytes", lit(0))
    total_bytes, max_bytes = captures_df.select(F.sum(size), F.max(size)).first()
    num_partitions = max(
        captures_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / BYTES_PER_TASK),
    )
    frames_df = split_captures(
        captures_df.where(size < threshold_bytes).repartition(
            num_partitions, "file_path"
        )
    )
    if (max_bytes or 0) < threshold_bytes:
        return frames_df
    large_file_frames_df = split_captures(
        captures_df.where(size >= threshold_bytes).repartition(
            num_partitions, "file_path"
        )
    )
    return frames_df.unionByName(
        large_file_frames_df.repartition("file_id", "frame_no")
    )


def split_captures(files_df: DataFrame) -> DataFrame:
    """Split (file_id, sid, file_name, pcap) rows into one row per frame.

    A file that cannot be fully read adds one error row with a null frame, its ``file_name`` and a
    ``fault``: ``missing``, ``not_pcap``, ``not_ethernet`` or ``cut_off``. If there is no ``pcap`` column,
    ``file_bytes`` bytes are read from ``file_path``.
    """
    return files_df.mapInArrow(_iter_frame_batches, from_arrow_schema(FRAME_SCHEMA))


def _iter_frame_batches(
    file_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in file_batches
        for file in batch.to_pylist()
        for row in _iter_frame_rows(file)
    )
    while chunk := list(itertools.islice(rows, FRAMES_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=FRAME_SCHEMA)


def _iter_frame_rows(file: dict) -> Iterator[tuple]:
    size = len(file["pcap"]) if "pcap" in file else file["file_bytes"]
    if size is None:
        yield file["file_id"], file["sid"], 1, None, None, "missing", file["file_name"]
        return
    if "pcap" in file:
        stream = io.BytesIO(file["pcap"])
    else:
        fs, path = arrow_location(file["file_path"])
        stream = io.BufferedReader(
            fs.open_input_stream(path, compression=None), min(size + 1, 2**22)
        )
    with stream:
        for frame_no, (ts_us, frame, fault) in enumerate(
            _iter_pcap_records(stream, size), start=1
        ):
            yield file["file_id"], file["sid"], frame_no, ts_us, frame, fault, (
                file["file_name"] if fault else None
            )


def _iter_pcap_records(
    stream: BinaryIO, size: int
) -> Iterator[tuple[int | None, bytes | None, str | None]]:
    """Yield (epoch microseconds, frame, None) for each record, ending with (None, None, fault) on a parse error."""
    file_header = stream.read(FILE_HEADER_BYTES)
    remaining_bytes = size - FILE_HEADER_BYTES
    if file_header[:4] not in MAGIC_NUMBERS:
        yield None, None, "not_pcap"
        return
    byte_order, ticks_per_us = MAGIC_NUMBERS[file_header[:4]]
    if (
        remaining_bytes >= 0
        and struct.unpack_from(f"{byte_order}I", file_header, 20)[0] & 0xFFFF
        != LINK_TYPE_ETHERNET
    ):
        yield None, None, "not_ethernet"
        return
    record_header = struct.Struct(f"{byte_order}III4x")
    while remaining_bytes >= record_header.size:
        seconds, fraction, captured_length = record_header.unpack(
            stream.read(record_header.size)
        )
        remaining_bytes -= record_header.size + captured_length
        if remaining_bytes >= 0:
            yield seconds * 1_000_000 + fraction // ticks_per_us, stream.read(
                captured_length
            ), None
    if remaining_bytes:
        yield None, None, "cut_off"
