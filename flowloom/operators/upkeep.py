"""Data quality operators for the flow table: deduplication, session stitching and feed health metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from flowloom.functions.flows import flow_bytes, flow_packets
from flowloom.functions.times import (
    MINUTE,
    bucket_index,
    to_micros,
    micros_between,
    utc_date,
)
from flowloom.operators.scaling import LookupTable, cumulative_frame
from flowloom.schemas import FLOW_RECORD_FIELDS

CONNECTION_KEY = ["sport", "sid", "vlan", "proto", "saddr", "daddr", "dport"]
SESSION_COLUMNS = "flow_id sid saddr daddr dport stime ltime reason records total_bytes total_packets".split()

# Maximum time range of a single connection or sensor that one task has to sort.
SLICE_DURATION = 10 * MINUTE


def drop_duplicate_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate flow records, keeping the earliest ingested and adding ``copies`` and ``last_ingest_ts``.

    Duplicates match on every field the meter reported. Using an aggregate means that even a heavily
    duplicated record is reduced to one row per task before the shuffle.
    """
    key_cols = sorted(FLOW_RECORD_FIELDS, key=lambda name: name != "stime")
    flows = flows.drop("copies", "last_ingest_ts")
    other_cols = [
        name
        for name in flows.columns
        if name not in (*key_cols, "ingest_ts", "flow_id")
    ]
    deduplicated = flows.groupBy(*key_cols).agg(
        F.min(struct("ingest_ts", "flow_id", *other_cols)).alias("kept"),
        count("*").alias("copies"),
        F.max("ingest_ts").alias("last_ingest_ts"),
    )
    return deduplicated.select(
        *[name if name in key_cols else f"kept.{name}" for name in flows.columns],
        "copies",
        "last_ingest_ts",
    )


def stitch_sessions(
    flows: DataFrame, max_gap: timedelta = timedelta(seconds=300)
) -> DataFrame:
    """Merge records split by the active timeout into sessions, counting duplicate records once.

    Most connections are never split, so their records are already complete sessions. The rest are
    first merged within time slices. Only the first and last fragment of a slice can belong to a
    longer session, so the per-connection window receives at most two rows per slice.
    """
    split_connections = LookupTable.of(
        flows.filter("reason = 'active'").select(*CONNECTION_KEY).distinct()
    )
    unsplit = _deduplicate_records(
        split_connections.join_to(flows, CONNECTION_KEY, "left_anti")
    )
    split = _deduplicate_records(
        split_connections.join_to(flows, CONNECTION_KEY, "left_semi")
    )
    records = split.withColumn("slice", bucket_index("stime", SLICE_DURATION))
    slice_window = Window.partitionBy(*CONNECTION_KEY, "slice").orderBy("stime")
    is_boundary = (
        lag("stime").over(slice_window).isNull()
        | lead("stime").over(slice_window).isNull()
    )
    flagged = records.withColumns(
        {"continues": _is_continuation(slice_window, max_gap), "at_edge": is_boundary}
    )
    fragments = _merge_session_fragments(
        flagged, "slice", F.max("at_edge").alias("at_edge")
    )

    connection_window = Window.partitionBy(*CONNECTION_KEY, "finished").orderBy("stime")
    crosses_slices = lag("slice").over(connection_window) != col("slice")
    flagged = fragments.withColumn(
        "finished", when(~col("at_edge"), col("stime"))
    ).withColumn(
        "continues", crosses_slices & _is_continuation(connection_window, max_gap)
    )
    return (
        _merge_session_fragments(flagged, "finished")
        .select(*SESSION_COLUMNS)
        .unionByName(unsplit.select(*SESSION_COLUMNS))
    )


def _deduplicate_records(flows: DataFrame) -> DataFrame:
    totals = flow_bytes().alias("total_bytes"), flow_packets().alias("total_packets")
    deduplicated = flows.groupBy("stime", *CONNECTION_KEY).agg(
        F.min(struct("flow_id", "ltime", "reason", *totals)).alias("record")
    )
    return deduplicated.selectExpr(
        *CONNECTION_KEY,
        "stime",
        "record.*",
        "record.ltime AS paused_at",
        "1L AS records",
    )


def _is_continuation(window: WindowSpec, max_gap: timedelta) -> Column:
    gap = micros_between(lag("paused_at").over(window), "stime")
    return (lag("reason").over(window) == "active") & (gap <= to_micros(max_gap))


def _merge_session_fragments(
    fragments: DataFrame, partition_col: str, *extra_aggs: Column
) -> DataFrame:
    running_window = cumulative_frame(
        Window.partitionBy(*CONNECTION_KEY, partition_col).orderBy("stime")
    )
    return (
        fragments.withColumn(
            "session", F.max(expr("IF(continues, NULL, stime)")).over(running_window)
        )
        .groupBy(*CONNECTION_KEY, partition_col, "session")
        .agg(
            min_by("flow_id", "stime").alias("flow_id"),
            F.min("stime").alias("stime"),
            F.max("ltime").alias("ltime"),
            *[max_by(name, "stime").alias(name) for name in ("reason", "paused_at")],
            *[
                F.sum(name).alias(name)
                for name in ("records", "total_bytes", "total_packets")
            ],
            *extra_aggs,
        )
    )


def compute_feed_health(
    flows: DataFrame, late_after: timedelta = timedelta(seconds=600)
) -> DataFrame:
    """Compute the flow count, ingest delays, longest gap and invalid record count per sensor and UTC date.

    Gaps are computed within time slices and then between them, so no task sorts all of a sensor's rows.
    """
    delay = micros_between("ltime", "ingest_ts")
    is_invalid = expr(
        "ltime < stime OR greatest(sport, dport) > 65535 "
        "OR least(sport, dport, sbytes, dbytes, sdata, ddata, spkts, dpkts) < 0"
    )
    timestamp_stats = flows.groupBy("sid", "stime").agg(
        count("*").alias("flow_count"),
        count_if(delay > to_micros(late_after)).alias("late_flows"),
        F.max(delay).alias("max_delay_us"),
        count_if(is_invalid).alias("implausible"),
    )
    metrics = [
        F.sum("flow_count").alias("flow_count"),
        F.sum("late_flows").alias("late_flows"),
        F.max("max_delay_us").alias("max_delay_us"),
        coalesce(F.max("silence"), lit(0)).alias("max_silence_us"),
        F.sum("implausible").alias("implausible"),
    ]
    prev_stime = lag("stime").over(Window.partitionBy("slice", "sid").orderBy("stime"))
    slices = (
        timestamp_stats.withColumn("slice", bucket_index("stime", SLICE_DURATION))
        .withColumn("silence", micros_between(prev_stime, "stime"))
        .groupBy("slice", "sid")
        .agg(F.min("stime").alias("first"), F.max("stime").alias("last"), *metrics)
    )
    prev_slice_end = lag("last").over(Window.partitionBy("sid").orderBy("slice"))
    with_gaps = slices.withColumn(
        "silence", greatest("max_silence_us", micros_between(prev_slice_end, "first"))
    )
    return with_gaps.groupBy("sid", utc_date("first").alias("flow_date")).agg(*metrics)
