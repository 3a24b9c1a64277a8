"""Detect suspicious behavior in flow records: beacons, volume spikes, scans and new channels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    sqrt,
    try_divide,
    try_multiply,
)

from flowloom.functions.flows import flow_bytes
from flowloom.functions.times import (
    HOUR,
    MINUTE,
    bucket_index,
    bucket_start,
    bucket_index_to_timestamp,
    timestamp_literal,
    micros_between,
)
from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize

HOST_KEYS = ["sid", "saddr"]
CHANNEL_KEYS = [*HOST_KEYS, "daddr", "proto", "dport"]
SCAN_KEYS = [*HOST_KEYS, "window_start"]
BASELINE_HOURS = 24

# Maximum time range of a channel that is sorted within one window partition.
SLICE_DURATION = 10 * MINUTE


def _square(value: Column | str) -> Column:
    """Square a value using decimal arithmetic, so that variance is 0 if and only if all values are equal."""
    decimal_value = (col(value) if isinstance(value, str) else value).cast(
        "decimal(19, 0)"
    )
    return decimal_value * decimal_value


def find_beacons(
    flows: DataFrame, min_contacts: int = 10, max_jitter: float = 0.1
) -> DataFrame:
    """Return channels contacted at nearly constant intervals.

    ``jitter`` is the standard deviation of the gaps between contacts divided by their mean. Gaps are
    computed within time slices and then between them, so no task sorts a whole channel.
    """
    contacts = (
        flows.select(*CHANNEL_KEYS, "stime")
        .distinct()
        .withColumn("slice", bucket_index("stime", SLICE_DURATION))
    )
    previous_contact = lag("stime").over(
        Window.partitionBy("slice", *CHANNEL_KEYS).orderBy("stime")
    )
    slice_stats = (
        contacts.withColumn(
            "gap", coalesce(micros_between(previous_contact, "stime"), lit(0))
        )
        .groupBy("slice", *CHANNEL_KEYS)
        .agg(
            count("*").alias("contacts"),
            F.min("stime").alias("first_seen"),
            F.max("stime").alias("last_seen"),
            F.sum(_square("gap")).alias("squares"),
        )
    )
    previous_last_seen = lag("last_seen").over(
        Window.partitionBy(*CHANNEL_KEYS).orderBy("slice")
    )
    channel_stats = (
        slice_stats.withColumn(
            "gap", coalesce(micros_between(previous_last_seen, "first_seen"), lit(0))
        )
        .groupBy(*CHANNEL_KEYS)
        .agg(
            F.sum("contacts").alias("contacts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum(col("squares") + _square("gap")).alias("squares"),
        )
        .filter(col("contacts") >= min_contacts)
    )
    gap_count = col("contacts") - 1
    span_micros = micros_between("first_seen", "last_seen")
    # The product overflows only when the gaps are too irregular for the channel to be a beacon.
    jitter = try_divide(
        sqrt(try_multiply("squares", gap_count) - _square(span_micros)), span_micros
    )
    scored = channel_stats.withColumns(
        {"mean_gap": try_divide(span_micros, gap_count) / 1e6, "jitter": jitter}
    )
    return scored.filter(col("jitter") < max_jitter).drop("squares")


def find_volume_spikes(
    flows: DataFrame, min_z_score: float = 6.0, min_busy_hours: int = 6
) -> DataFrame:
    """Return the hours in which the z-score of a host's sent bytes exceeds ``min_z_score``.

    The baseline is the host's preceding 24 hours, with inactive hours counted as 0.
    """
    hourly_totals = flows.groupBy(
        *HOST_KEYS, bucket_index("stime", HOUR).alias("hour")
    ).agg(expr("sum(greatest(sbytes, 0)) AS bytes_sent"))
    baseline_window = (
        Window.partitionBy(*HOST_KEYS).orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    )
    baselines = hourly_totals.withColumns(
        {
            "busy_hours": count("*").over(baseline_window),
            "total": F.sum("bytes_sent").over(baseline_window),
            "squares": F.sum(_square("bytes_sent")).over(baseline_window),
        }
    )
    scaled_stddev = sqrt(col("squares") * BASELINE_HOURS - _square("total"))
    scaled_deviation = col("bytes_sent").cast("decimal(19, 0)") * BASELINE_HOURS - col(
        "total"
    )
    scored = baselines.filter(col("busy_hours") >= min_busy_hours).select(
        *HOST_KEYS,
        bucket_index_to_timestamp(col("hour"), HOUR).alias("hour_start"),
        "bytes_sent",
        (col("total") / BASELINE_HOURS).alias("baseline_mean"),
        (scaled_stddev / BASELINE_HOURS).alias("baseline_std"),
        try_divide(scaled_deviation, scaled_stddev).alias("z_score"),
    )
    return scored.filter(col("z_score") > min_z_score)


def find_new_channels(flows: DataFrame, since: datetime) -> DataFrame:
    """Return channels first seen at or after ``since``; ``novelty`` indicates a new host, peer or service."""
    channels = materialize(
        flows.groupBy(*CHANNEL_KEYS).agg(
            F.min("stime").alias("first_seen"),
            count("*").alias("flow_count"),
            F.sum(flow_bytes()).alias("total_bytes"),
        )
    )
    is_new = col("first_seen") >= timestamp_literal(since)
    new_channels = channels.filter(is_new)
    for join_keys, flag_column in (
        (HOST_KEYS, "known_host"),
        ([*HOST_KEYS, "daddr"], "known_peer"),
    ):
        known_keys = (
            channels.filter(~is_new)
            .select(*join_keys, lit(True).alias(flag_column))
            .distinct()
        )
        new_channels = LookupTable.of(known_keys).join_to(
            new_channels, join_keys, "left"
        )
    novelty = "CASE WHEN known_peer THEN 'new_service' WHEN known_host THEN 'new_peer' ELSE 'new_host' END AS novelty"
    return new_channels.selectExpr(
        *CHANNEL_KEYS, novelty, "first_seen", "flow_count", "total_bytes"
    )


def find_unanswered_probes(
    flows: DataFrame, window: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the host, time window and target of every flow with no response packets."""
    return flows.filter("dpkts = 0").select(
        *HOST_KEYS,
        bucket_start("stime", window).alias("window_start"),
        "daddr",
        "dport",
    )


def find_scans(probes: DataFrame, min_targets: int = 20) -> DataFrame:
    """Return hosts and windows with at least ``min_targets`` distinct targets, as ``hosts`` or ``ports`` scans."""
    counts = probes.groupBy(*SCAN_KEYS).agg(
        count_distinct("daddr", "dport").alias("target_count"),
        count_distinct("daddr").alias("host_count"),
        count_distinct("dport").alias("port_count"),
    )
    scans = counts.filter(col("target_count") >= min_targets)
    return scans.withColumn(
        "scan_kind", expr("IF(host_count >= port_count, 'hosts', 'ports')")
    )
