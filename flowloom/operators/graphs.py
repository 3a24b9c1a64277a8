"""Traverse the host graph to find control network zones and lateral movement.

Both algorithms iterate until convergence, with no limit on path length. Every iteration is
materialized to shared storage, so losing an executor costs only the iteration in progress.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from flowloom.functions.tcp import TCP
from flowloom.operators.components import find_connected_components
from flowloom.operators.scaling import LookupTable, estimate_row_bytes
from flowloom.sources.tables import materialize, materialize_with_metric

# Modbus, DNP3 and EtherNet/IP.
CONTROL_PORTS = (502, 20000, 44818)

# SSH, SMB, RDP and VNC.
REMOTE_ACCESS_PORTS = (22, 445, 3389, 5900)


def _filter_bidirectional_flows(flows: DataFrame, ports: Sequence[int]) -> DataFrame:
    return flows.filter(col("dport").isin(*ports)).filter(
        "dpkts > 0 AND saddr != daddr"
    )


def find_control_zones(
    flows: DataFrame, ports: Sequence[int] = CONTROL_PORTS
) -> DataFrame:
    """Return the zone, zone size and neighbor count for each sensor and address.

    A zone is a connected component of bidirectional control traffic.
    """
    pairs = _filter_bidirectional_flows(flows, ports).selectExpr(
        "sid", "greatest(saddr, daddr) AS high", "least(saddr, daddr) AS low"
    )
    edges = materialize(pairs.distinct())
    edges_by_device = edges.selectExpr(
        "sid", "explode(array(high, low)) AS addr"
    ).groupBy("sid", "addr")
    zone_members = (
        edges_by_device.agg(count("*").alias("neighbors"))
        .join(
            find_connected_components(edges, ["sid"]).selectExpr(
                "sid", "high AS addr", "low"
            ),
            ["sid", "addr"],
            "left",
        )
        .withColumn("zone_addr", coalesce("low", "addr"))
    )
    zone_sizes = LookupTable.of(
        zone_members.groupBy("sid", "zone_addr").agg(count("*").alias("zone_size"))
    )
    return zone_sizes.join_to(zone_members, ["sid", "zone_addr"]).select(
        "sid", "addr", "zone_addr", "zone_size", "neighbors"
    )


def find_attack_reachable_hosts(
    flows: DataFrame, ports: Sequence[int] = REMOTE_ACCESS_PORTS
) -> DataFrame:
    """Return hosts reachable from a confirmed attack via remote-access flows with strictly increasing start times.

    Iteration n computes each host's earliest arrival time over paths of up to n hops. Only the
    frontier (hosts whose arrival time just improved) is expanded. It has one row per host, which
    avoids a self-join on the edges.
    """
    edges = materialize(
        _filter_bidirectional_flows(flows.filter(col("proto") == TCP), ports).select(
            "saddr", "daddr", "stime", "is_attack"
        )
    )
    arrivals, reached = edges.filter("is_attack"), None
    for hop_count in itertools.count(1):
        candidates = arrivals.selectExpr(
            "daddr AS addr", "stime AS reached_at", f"{hop_count} AS min_hops"
        )
        arrivals_by_host = (
            candidates if reached is None else candidates.unionByName(reached)
        ).groupBy("addr")
        improved_sql = f"coalesce(min(reached_at) < min(IF(min_hops < {hop_count}, reached_at, NULL)), true) AS improved"
        earliest_arrivals = arrivals_by_host.agg(
            F.min("reached_at").alias("reached_at"),
            F.min("min_hops").alias("min_hops"),
            expr(improved_sql),
        )
        hosts, frontier_bytes = materialize_with_metric(
            earliest_arrivals,
            F.sum(when(col("improved"), estimate_row_bytes(earliest_arrivals))),
        )
        reached = hosts.drop("improved")
        if not frontier_bytes:
            return reached
        frontier = LookupTable(
            hosts.filter("improved").selectExpr("addr AS saddr", "reached_at"),
            frontier_bytes,
        )
        arrivals = frontier.join_to(edges, ["saddr"]).filter("stime > reached_at")
