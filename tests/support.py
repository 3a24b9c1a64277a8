"""Test helpers for locating sample data, building small tables and comparing results."""

import itertools
import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.operators.scaling import BROADCAST_LIMIT_SETTING
from flowloom.schemas import FLOW_RECORD_FIELDS, TABLE_SCHEMAS
from flowloom.sources.storage import Storage, task_attempt_path

START = datetime(2024, 3, 10)
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(scale="sf0.01"):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def with_heartbeats(rows):
    """Return the rows plus two far-future heartbeats per sensor, which advance its event time past all other rows."""
    last_sensor_rows = {row.get("sid"): row for row in rows}.values()
    return rows + [
        row | {"ts": timestamp_at(10**7 + second), "tcp_flags": 0}
        for row in last_sensor_rows
        for second in (0, 1)
    ]


def make_flow(flow_id, seconds=0, duration_seconds=1, **overrides):
    """Build a default bidirectional flow that starts ``seconds`` after ``START``."""
    row = {
        name: "" if data_type == "string" else 0
        for name, data_type in FLOW_RECORD_FIELDS.items()
    }
    row.update(
        flow_id=flow_id,
        sid="north",
        stime=timestamp_at(seconds),
        ltime=timestamp_at(seconds + duration_seconds),
        reason="close",
    )
    row.update(
        proto=6,
        saddr="10.0.0.1",
        sport=40000,
        daddr="198.18.0.1",
        dport=443,
        ingest_ts=timestamp_at(seconds + duration_seconds),
    )
    row.update(sbytes=100, dbytes=200, spkts=2, dpkts=3, is_attack=None)
    return row | overrides


def make_packet(packet_id, seconds, **overrides):
    """Build a default TCP packet sent ``seconds`` after ``START``."""
    row = dict(
        packet_id=packet_id,
        sid="north",
        ts=timestamp_at(seconds),
        vlan=0,
        proto=6,
        ip_bytes=60,
        tcp_flags=16,
    )
    return (
        row
        | dict(
            saddr="10.0.0.1", sport=40000, daddr="198.18.0.1", dport=443, payload=None
        )
        | overrides
    )


def make_payload(flow_id, spayload, dpayload=None, **overrides):
    row = {
        "flow_id": flow_id,
        "ts": timestamp_at(flow_id),
        "proto": 6,
        "sport": 40000,
        "dport": 40001,
    }
    return row | {"spayload": spayload, "dpayload": dpayload} | overrides


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def table(spark, table_name, rows):
    """Create a DataFrame from dicts using the named table's schema; missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), StructType.fromDDL(TABLE_SCHEMAS[table_name])
    )


def write_table(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, rows), path)


def read_table(folder, table_name):
    return normalize_timestamps(
        pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    )


def normalize_timestamps(value):
    """Recursively convert timezone-aware datetimes to naive UTC."""
    if isinstance(value, dict):
        return {key: normalize_timestamps(item) for key, item in value.items()}
    if isinstance(value, list):
        return [normalize_timestamps(item) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df):
    return normalize_timestamps(df.toArrow().to_pylist())


def run_sql(sql, folder):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            if Path(f"{folder}/{table_name}.parquet").exists():
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{folder}/{table_name}.parquet'"
                )
        return normalize_timestamps(connection.sql(sql).to_arrow_table().to_pylist())


def _sort_key(value):
    if isinstance(value, dict):
        return repr([_sort_key(value[key]) for key in sorted(value)])
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _approx_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _approx_equal(left[key], right[key]) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    return left == right


def assert_same_rows(actual, expected):
    """Assert that a DataFrame or list of dicts matches the expected rows, ignoring row order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row
        ), f"\n     got {actual_row}\n  wanted {expected_row}\n({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class Crash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crash_when_moving_to(fragment, after=0):
    """Inject a crash into a move whose target contains ``fragment``, once ``after`` such moves have succeeded.

    Moves within a commit count too.
    """
    original_move = Storage.move
    match_counter = itertools.count()

    def move_or_crash(storage, source, target):
        if fragment in target and next(match_counter) == after:
            raise Crash(f"Crash at {target}")
        original_move(storage, source, target)

    def commit_file_by_file(storage, folder, attempt):
        staging_dir = f"{task_attempt_path(folder, attempt).removeprefix('file:')}/rows"
        for name in list_visible_files(staging_dir):
            move_or_crash(storage, f"{staging_dir}/{name}", f"{folder}/{name}")

    with mock.patch.multiple(
        Storage, move=move_or_crash, commit_attempt=commit_file_by_file
    ):
        with pytest.raises(Exception, match="Crash at"):
            yield


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def list_visible_files(folder):
    relative_paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    return sorted(
        str(path)
        for path in relative_paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )


def get_file_sizes(folder):
    """Return the size of every file under a folder, including hidden files."""
    return {
        path: path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    }


class IOStats(NamedTuple):
    """Bytes stored in a folder before an operation, and bytes read and written by that operation."""

    stored: int
    read: int
    written: int


def measure_io(spark, folder, operation):
    fs_class = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem
    hadoop_conf = fs_class.getLocal(
        spark.sparkContext._jsc.hadoopConfiguration()
    ).getConf()
    statistics = fs_class.getGlobalStorageStatistics().get("file")
    original_buffer_size = hadoop_conf.get("io.file.buffer.size")
    stored_bytes = sum(get_file_sizes(folder).values())
    initial_counters = {
        name: statistics.getLong(name) for name in ("bytesRead", "bytesWritten")
    }
    # Hadoop's statistics exclude vectored reads and include read-ahead, which would dominate for files this small.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    hadoop_conf.set("io.file.buffer.size", "1024")
    try:
        operation()
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
        hadoop_conf.set("io.file.buffer.size", original_buffer_size)
    return IOStats(
        stored_bytes,
        *(statistics.getLong(name) - count for name, count in initial_counters.items()),
    )


def assert_io_is_incremental(short_history, long_history):
    """Assert that on a much longer history, writes grow by under 20% and reads by under 10% of the added bytes."""
    assert (
        long_history.stored > 5 * short_history.stored
        and long_history.written < 1.2 * short_history.written
    ), (short_history, long_history)
    assert (
        long_history.read - short_history.read
        < (long_history.stored - short_history.stored) / 10
    ), (short_history, long_history)
