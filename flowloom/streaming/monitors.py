"""Streaming traffic totals and scan alerts over inserted flows.

Flows can arrive days late and a watermark would drop them, so these jobs do not use Spark's streaming
state. They upsert into time-partitioned tables, reading and writing only the partitions a micro-batch affects.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.flows import sum_traffic_totals
from flowloom.functions.times import DAY, HOUR, MINUTE, SECOND
from flowloom.operators.behavior import find_scans, find_unanswered_probes
from flowloom.operators.reports import traffic_per_window
from flowloom.sources.sinks import BatchId
from flowloom.sources.tables import materialize_with_metric
from flowloom.sources.versioned import VersionedTable
from flowloom.streaming.runner import Pace, run_batches, read_table_stream

TRAFFIC_WINDOW_SCHEMA = (
    "sid string, proto bigint, window_start timestamp, flow_count bigint, total_bytes bigint, "
    "total_packets bigint"
)
SCAN_ALERT_SCHEMA = (
    "sid string, saddr string, window_start timestamp, target_count bigint, host_count bigint, port_count bigint, "
    "scan_kind string"
)
_WINDOW_PARTITION_EXPR = "unix_seconds(window_start)"


def traffic_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`start_traffic_totals`, partitioned by day."""
    return VersionedTable(
        spark,
        folder,
        TRAFFIC_WINDOW_SCHEMA,
        part_by=f"{_WINDOW_PARTITION_EXPR} DIV {DAY // SECOND}",
    )


def alert_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the output table of :func:`start_scan_alerts`, partitioned by window."""
    return VersionedTable(
        spark, folder, SCAN_ALERT_SCHEMA, part_by=_WINDOW_PARTITION_EXPR
    )


def start_traffic_totals(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that maintains traffic totals per sensor, IP protocol and sliding window."""
    table = traffic_table(spark, output)

    def merge_totals(totals: DataFrame) -> DataFrame:
        return totals.groupBy("sid", "proto", "window_start").agg(*sum_traffic_totals())

    def upsert_totals(flows: DataFrame, batch_id: BatchId) -> None:
        table.upsert(traffic_per_window(flows, length, slide), batch_id, merge_totals)

    flows = read_table_stream(spark, source, "flows", pace.max_bytes).select(
        "sid", "proto", "stime", "sbytes", "dbytes", "spkts", "dpkts"
    )
    return run_batches(flows, checkpoint, pace, upsert_totals)


def start_scan_alerts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    window: timedelta = 5 * MINUTE,
    min_targets: int = 20,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Start a query that maintains one alert per host and window with at least ``min_targets`` unanswered targets.

    Distinct counts are not additive, so each window's deduplicated probes are stored under the checkpoint,
    and only the windows affected by a micro-batch are recomputed.
    """
    probes = find_unanswered_probes(
        read_table_stream(spark, source, "flows", pace.max_bytes), window
    )
    probe_table = VersionedTable(
        spark,
        f"{checkpoint}/probes",
        probes.schema.toDDL(),
        part_by=_WINDOW_PARTITION_EXPR,
    )
    output_table = alert_table(spark, output)

    def update_alerts(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_probes, partitions = materialize_with_metric(
            batch_df, collect_set(expr(_WINDOW_PARTITION_EXPR))
        )
        if partitions and not probe_table.includes(batch_id):
            probe_table.replace(
                probe_table.read(partitions).unionByName(new_probes).distinct(),
                batch_id,
                partitions,
            )
        if partitions and not output_table.includes(batch_id):
            output_table.replace(
                find_scans(probe_table.read(partitions), min_targets),
                batch_id,
                partitions,
            )

    return run_batches(probes, checkpoint, pace, update_alerts)
