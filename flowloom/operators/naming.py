"""Passive DNS analytics: destination name enrichment, CNAME chain resolution and tunnelling detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    length,
    lit,
    lower,
    replace,
    sort_array,
    struct,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from flowloom.functions.times import (
    DAY,
    MINUTE,
    bucket_index,
    to_micros,
    micros_between,
)
from flowloom.operators.caches import dns_answers
from flowloom.operators.protocols.dns import AAAA, CNAME, A
from flowloom.operators.scaling import (
    LookupTable,
    estimate_row_bytes,
    preceding_rows_frame,
    cumulative_frame,
)
from flowloom.sources.tables import materialize_with_metric

# Maximum time span of one address's flows and answers that a single task sorts.
SLICE_DURATION = 10 * MINUTE


def _address_answers(sightings: DataFrame) -> DataFrame:
    return dns_answers(sightings).filter(col("rr_type").isin(A, AAAA))


def _latest_first_sort_key(text: Column) -> Column:
    """Return a struct that sorts by ``ts`` descending, breaking ties by ``text`` ascending."""
    return struct((-unix_micros("ts")).alias("age"), text.alias("text"))


def with_destination_names(
    flows: DataFrame, sightings: DataFrame, max_age: timedelta = DAY
) -> DataFrame:
    """Add ``dns_name`` and ``resolved_at`` from the latest answer for the flow's destination, if at most ``max_age`` old.

    This as-of join unions and sorts flows and answers instead of joining them. It partitions by address
    and time slice to spread a hot address over many tasks. Each slice that contains flows is
    seeded with the latest answer as of the start of the slice.
    """
    answers = _address_answers(sightings).select(
        col("rr_value").alias("daddr"),
        bucket_index("ts", SLICE_DURATION).alias("slice"),
        col("ts").alias("stime"),
        _latest_first_sort_key(col("rr_name")).alias("answer"),
    )
    answers = answers.groupBy("stime", "slice", "daddr").agg(
        F.min("answer").alias("answer")
    )
    sliced_flows = flows.withColumn("slice", bucket_index("stime", SLICE_DURATION))
    seeds = (
        answers.drop("stime")
        .unionByName(sliced_flows.select("slice", "daddr"), allowMissingColumns=True)
        .groupBy("slice", "daddr")
        .agg(
            F.min("answer").alias("latest"), F.max(isnull("answer")).alias("has_flows")
        )
        .withColumn(
            "answer",
            F.min("latest").over(
                preceding_rows_frame(Window.partitionBy("daddr").orderBy("slice"))
            ),
        )
        .filter("has_flows AND answer IS NOT NULL")
        .select("slice", "daddr", "answer")
    )
    timeline = sliced_flows.unionByName(
        answers.unionByName(seeds, allowMissingColumns=True), allowMissingColumns=True
    )
    # Seeds have a null timestamp and sort first; answers sort before flows with the same timestamp.
    cumulative_window = cumulative_frame(
        Window.partitionBy("slice", "daddr").orderBy("stime", isnull("answer"))
    )
    enriched = timeline.withColumn(
        "latest", F.min("answer").over(cumulative_window)
    ).filter("answer IS NULL")
    resolved_at = timestamp_micros(-col("latest.age"))
    is_recent = micros_between(resolved_at, "stime") <= to_micros(max_age)
    return enriched.select(
        *flows.columns,
        when(is_recent, col("latest.text")).alias("dns_name"),
        when(is_recent, resolved_at).alias("resolved_at"),
    )


def follow_aliases(sightings: DataFrame) -> DataFrame:
    """Resolve each alias through its latest CNAME target to the final name, hop count and that name's addresses.

    Uses pointer jumping: each iteration replaces a target with its own target, doubling the hops covered.
    If an iteration resolves no new chain, no longer chain exists and the remaining aliases lead into cycles.
    """
    cnames_by_alias = (
        dns_answers(sightings)
        .filter(col("rr_type") == CNAME)
        .groupBy(col("rr_name").alias("alias_name"))
    )
    targets = cnames_by_alias.agg(
        F.min(_latest_first_sort_key(lower("rr_value")))["text"].alias("target")
    )
    chains = targets.selectExpr("*", "1 AS hops", "false AS ended")
    prev_unresolved_count = None
    while True:
        metrics = struct(F.sum(estimate_row_bytes(chains)), expr("count_if(NOT ended)"))
        chains, (size_bytes, unresolved_count) = materialize_with_metric(
            chains, metrics
        )
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        next_hops = chains.selectExpr(
            "alias_name AS target", "struct(target, hops, ended) AS next"
        )
        chains = (
            LookupTable(next_hops, size_bytes)
            .join_to(chains, ["target"], "left")
            .selectExpr(
                "alias_name",
                "coalesce(next.target, target) AS target",
                "hops + coalesce(next.hops, 0) AS hops",
                "coalesce(next.ended, true) AS ended",
            )
        )
    final_names = LookupTable(
        chains.filter("ended").selectExpr("target AS rr_name").distinct(),
        size_bytes or 0,
    )
    addresses = (
        final_names.join_to(
            _address_answers(sightings).select("rr_name", "rr_value"),
            ["rr_name"],
            "left_semi",
        )
        .distinct()
        .groupBy(col("rr_name").alias("target"))
        .agg(sort_array(collect_list("rr_value")).alias("addresses"))
    )
    return (
        LookupTable.of(addresses)
        .join_to(chains, ["target"], "left")
        .selectExpr(
            "alias_name",
            "IF(ended, target, NULL) AS final_name",
            "IF(ended, hops, NULL) AS hops",
            "NOT ended AS in_loop",
            "coalesce(addresses, array()) AS addresses",
        )
    )


def profile_dns_zones(
    sightings: DataFrame,
    flows: DataFrame,
    long_name_chars: int = 50,
    min_long_names: int = 5,
) -> DataFrame:
    """Summarize queries per DNS zone, flagging zones with ``min_long_names`` or more long names as ``suspect`` of tunnelling.

    A name's zone is its last two labels; the name is long if its other labels total at least ``long_name_chars``
    characters. Names and clients are deduplicated on their own keys first, to avoid skew from a dominant zone.
    """
    name = lower("rr_name")
    questions = sightings.filter(
        "NOT is_response AND rr_section = 0 AND rr_name LIKE '%.%.%'"
    ).select(
        substring_index(name, ".", -2).alias("dns_zone"),
        name.alias("name"),
        "flow_id",
        "ts",
    )
    name_stats = questions.groupBy("dns_zone", "name").agg(
        count("*").alias("questions"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
    subdomain_chars = length(replace("name", lit("."))) - (length("dns_zone") - 1)
    zone_stats = name_stats.groupBy("dns_zone").agg(
        F.sum("questions").alias("questions"),
        count("*").alias("name_count"),
        count_if(subdomain_chars >= long_name_chars).alias("long_names"),
        F.sum(subdomain_chars).alias("carried_chars"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    query_flows = (
        questions.select("dns_zone", "flow_id").distinct().join(flows, "flow_id")
    )
    client_counts = query_flows.groupBy("dns_zone").agg(
        count_distinct("sid", "saddr").alias("clients")
    )
    return zone_stats.join(client_counts, "dns_zone", "left").selectExpr(
        *"dns_zone questions name_count long_names carried_chars".split(),
        "coalesce(clients, 0) AS client_count",
        "first_seen",
        "last_seen",
        f"long_names >= {min_long_names} AS suspect",
    )
