"""Traffic reports and threat-hunting queries on the flow table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from flowloom.functions.flows import flow_bytes
from flowloom.operators import behavior, graphs, reports
from flowloom.operators.enrich import EndpointEnricher
from flowloom.sources.tables import load_table

REMOTE_LOGIN_FILTER = "proto = 6 AND dpkts > 0 AND (dport IN (22, 3389, 5900) OR applabel = 'ssh' OR startswith(applabel, 'ssh.'))"


def _load_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flows")


def search_flows(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 4, 6),
    end: datetime = datetime(2024, 3, 11, 18),
    condition: str = REMOTE_LOGIN_FILTER,
) -> DataFrame:
    """Return the flows in a UTC time range that match a SQL condition."""
    matched_df = reports.find_flows(_load_flows(spark, data_dir), start, end, condition)
    return matched_df.select(
        "flow_id",
        "sid",
        "stime",
        "saddr",
        "daddr",
        "dport",
        "applabel",
        flow_bytes().alias("total_bytes"),
    )


def traffic_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flows, bytes and packets per sensor and five-minute bucket, including empty buckets."""
    return reports.traffic_per_bucket(_load_flows(spark, data_dir))


def bandwidth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link load per sensor and five-minute bucket, prorating bytes over each flow's duration."""
    return reports.compute_link_load(_load_flows(spark, data_dir))


def top_talkers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts, host pairs and ports by bytes for each sensor and day."""
    return reports.get_top_talkers(_load_flows(spark, data_dir), k)


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and exact host counts by sensor, application and end reason, with rollup subtotals."""
    return reports.rollup_traffic(_load_flows(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` destinations (country and organization) by bytes sent for each application."""
    enricher = EndpointEnricher(
        load_table(spark, data_dir, "asn_prefixes"),
        load_table(spark, data_dir, "country_prefixes"),
    )
    return reports.get_top_destinations(
        load_table(spark, data_dir, "flows", spread=True), enricher, k
    )


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's distinct host count per day and per trailing week."""
    return reports.estimate_distinct_hosts(_load_flows(spark, data_dir))


def flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flow size and duration quantiles per application."""
    return reports.estimate_size_quantiles(_load_flows(spark, data_dir))


def heavy_hitter_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find destination services that account for at least 0.5% of all flows."""
    return reports.find_frequent_services(_load_flows(spark, data_dir))


def detect_beacons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that contact the same service at nearly constant intervals."""
    return behavior.find_beacons(_load_flows(spark, data_dir))


def detect_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a host's bytes sent far exceed its trailing 24-hour baseline."""
    return behavior.find_volume_spikes(_load_flows(spark, data_dir))


def new_conversations(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Find conversations first seen at or after ``since`` (UTC)."""
    return behavior.find_new_channels(_load_flows(spark, data_dir), since)


def control_network_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of devices linked by industrial control traffic."""
    return graphs.find_control_zones(_load_flows(spark, data_dir))


def trace_lateral_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hosts that an attacker could have reached via remote access after a confirmed attack."""
    return graphs.find_attack_reachable_hosts(_load_flows(spark, data_dir))
