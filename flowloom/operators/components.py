"""Compute the connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flowloom.operators.scaling import LookupTable
from flowloom.sources.tables import materialize_with_metric


def find_connected_components(
    edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Rewrite materialized edges (high, low) until each node points directly to its component's minimum node.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014). They shorten paths geometrically, never add
    edges, and need only each node's minimum neighbor rather than its adjacency list. Rows with
    different ``group_keys`` values belong to separate graphs.
    """

    def join_min_neighbor(node_column: str, df: DataFrame) -> DataFrame:
        min_neighbors = df.groupBy(*group_keys, col("high").alias(node_column)).agg(
            F.min("low").alias("lowest")
        )
        return LookupTable.of(min_neighbors).join_to(
            df, [*group_keys, node_column], "left"
        )

    changed = True
    while changed:
        large_star = join_min_neighbor("low", edges).selectExpr(
            *group_keys,
            "high",
            "coalesce(lowest, low) AS low",
            "lowest IS NOT NULL AS moved",
        )
        small_star = join_min_neighbor("high", large_star).selectExpr(
            *group_keys,
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low != lowest AS moved",
        )
        deduplicated = small_star.groupBy(*group_keys, "high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges, changed = materialize_with_metric(deduplicated, F.max("moved"))
    return edges.drop("moved")
