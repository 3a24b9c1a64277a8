"""Dashboard queries over the flow table: searches, time series, rankings and approximate aggregations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    grouping_id,
    hll_sketch_agg,
    lead,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    split,
    timestamp_micros,
    xxhash64,
)

from flowloom.functions.flows import (
    TOTAL_COLUMNS,
    flow_bytes,
    flow_packets,
    sum_traffic_totals,
    traffic_totals,
)
from flowloom.functions.times import (
    HOUR,
    MINUTE,
    as_utc,
    bucket_index,
    bucket_index_to_timestamp,
    timestamp_literal,
    to_micros,
    utc_date,
)
from flowloom.operators.enrich import EndpointEnricher
from flowloom.operators.scaling import top_k_per_group

BUCKETS_PER_TASK = 10_000

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2_000


def find_flows(
    flows: DataFrame, start: datetime, end: datetime, condition: Column | str = "true"
) -> DataFrame:
    """Return the flows that started in ``[start, end)`` and match a SQL condition.

    Partition pruning applies if the table is partitioned by ``flow_date``. Naive datetimes are treated as UTC.
    """
    if "flow_date" in flows.columns:
        inclusive_end = as_utc(end) - timedelta(microseconds=1)
        flows = flows.filter(
            col("flow_date").between(as_utc(start).date(), inclusive_end.date())
        )
    return flows.filter(
        (col("stime") >= timestamp_literal(start))
        & (col("stime") < timestamp_literal(end))
    ).filter(condition)


def _explode_buckets(bucket_ranges: DataFrame) -> DataFrame:
    """Explode each row into one row per ``bucket`` from ``first`` to ``last``, splitting long ranges across tasks."""
    chunks = bucket_ranges.withColumn(
        "start", explode(sequence("first", "last", lit(BUCKETS_PER_TASK)))
    )
    buckets = expr(f"sequence(start, least(last, start + {BUCKETS_PER_TASK - 1}))")
    return chunks.repartition("sid", "start").withColumn("bucket", explode(buckets))


def traffic_per_bucket(flows: DataFrame, interval: timedelta = 5 * MINUTE) -> DataFrame:
    """Aggregate traffic by sensor and start-time bucket, zero-filling the gaps between non-empty buckets."""
    bucket_totals = flows.groupBy(
        "sid", bucket_index("stime", interval).alias("bucket")
    ).agg(*traffic_totals())
    gap_end = lead("bucket").over(Window.partitionBy("sid").orderBy("bucket")) - 1
    bucket_ranges = bucket_totals.withColumn(
        "last", coalesce(gap_end, "bucket")
    ).withColumnRenamed("bucket", "first")
    totals = [
        expr(f"IF(bucket = first, {name}, 0) AS {name}") for name in TOTAL_COLUMNS
    ]
    return _explode_buckets(bucket_ranges).select(
        "sid",
        bucket_index_to_timestamp(col("bucket"), interval).alias("bucket_start"),
        *totals,
    )


def traffic_per_window(
    flows: DataFrame, length: timedelta = HOUR, slide: timedelta = 15 * MINUTE
) -> DataFrame:
    """Aggregate traffic by sensor, IP protocol and sliding window, pre-aggregating flows per slide interval."""
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    panes = flows.groupBy(
        "sid", "proto", bucket_index("stime", slide).alias("pane")
    ).agg(*traffic_totals())
    windows = panes.withColumn(
        "first_pane", expr(f"explode(sequence(pane - {length // slide - 1}, pane))")
    )
    window_start = bucket_index_to_timestamp(col("first_pane"), slide).alias(
        "window_start"
    )
    return windows.groupBy("sid", "proto", window_start).agg(*sum_traffic_totals())


def compute_link_load(flows: DataFrame, interval: timedelta = 5 * MINUTE) -> DataFrame:
    """Compute active flows and bits per second by sensor and bucket, prorating each flow's bytes over its duration.

    Flows with the same start and end buckets are aggregated before the explode, so its cost
    scales with the number of buckets rather than the number of flows.
    """
    interval_micros = to_micros(interval)
    # Treat zero-duration flows as lasting one microsecond so they stay in their start bucket.
    flow_rates = flows.selectExpr(
        "sid",
        "unix_micros(stime) AS began",
        "greatest(unix_micros(ltime), unix_micros(stime) + 1) AS ended",
        "double(greatest(sbytes, 0)) + greatest(dbytes, 0) AS bytes",
    ).withColumns(
        {
            "first": bucket_index(timestamp_micros("began"), interval),
            "last": bucket_index(timestamp_micros(col("ended") - 1), interval),
            "rate": expr("bytes / (ended - began)"),
        }
    )
    bucket_ranges = flow_rates.groupBy("sid", "first", "last").agg(
        count("*").alias("flows"),
        expr(
            f"sum(rate * (least(ended, (first + 1) * {interval_micros}) - began)) AS in_first"
        ),
        expr(f"sum(rate * (ended - last * {interval_micros})) AS in_last"),
        expr(f"sum(rate * {interval_micros}) AS in_others"),
    )
    bucket_bytes = expr(
        "CASE bucket WHEN first THEN in_first WHEN last THEN in_last ELSE in_others END"
    )
    return (
        _explode_buckets(bucket_ranges)
        .groupBy(
            "sid",
            bucket_index_to_timestamp(col("bucket"), interval).alias("bucket_start"),
        )
        .agg(
            F.sum("flows").alias("active_flows"),
            (F.sum(bucket_bytes) * 8 / interval.total_seconds()).alias(
                "bits_per_second"
            ),
        )
    )


def get_top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` hosts, host pairs and ports by total bytes for each sensor and UTC date."""
    talkers_sql = """stack(4,
        'host', saddr,
        'host', nullif(daddr, saddr),
        'pair', concat(saddr, '>', daddr),
        'port', concat(proto, '/', dport)) AS (ranked_by, talker)"""
    group_keys = ["sid", "flow_date", "ranked_by"]
    totals = (
        flows.select(
            "sid",
            utc_date("stime").alias("flow_date"),
            flow_bytes().alias("bytes"),
            expr(talkers_sql),
        )
        .filter("talker IS NOT NULL")
        .groupBy(*group_keys, "talker")
        .agg(F.sum("bytes").alias("total_bytes"), count("*").alias("flow_count"))
    )
    ranked = top_k_per_group(
        totals, group_keys, [desc("total_bytes"), asc("talker")], k
    )
    return ranked.select(*group_keys, "rank_no", "talker", "total_bytes", "flow_count")


def get_top_destinations(
    flows: DataFrame, enricher: EndpointEnricher | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` known destinations (organization and country) by bytes sent for each application.

    ``enricher`` can be omitted if the flows were already enriched during ingestion.
    """
    destination_cols = ["dcountry", "dasn", "dasnorg"]
    enriched = enricher.tag(flows, sides=["d"]) if enricher else flows
    totals = (
        enriched.filter("dasn != 0 OR dasnorg != '' OR dcountry != ''")
        .groupBy("applabel", *destination_cols)
        .agg(
            F.sum("sbytes").alias("bytes_sent"),
            count("*").alias("flow_count"),
            count_distinct("saddr").alias("sources"),
        )
    )
    ranked = top_k_per_group(
        totals, ["applabel"], [desc("bytes_sent"), *map(asc, destination_cols)], k
    )
    return ranked.select(
        "applabel", "rank_no", *destination_cols, "bytes_sent", "flow_count", "sources"
    )


def rollup_traffic(
    flows: DataFrame, dimensions: Sequence[str] = ("sid", "applabel", "reason")
) -> DataFrame:
    """Roll up traffic totals and exact distinct host counts; ``detail`` is the number of dimensions grouped by.

    A plain rollup with two distinct counts would expand every flow into a dozen rows. Instead, flows are
    pre-aggregated to one row per group, role and host, and only those rows are rolled up.
    """
    endpoints = flows.withColumns(
        {"bytes": flow_bytes(), "packets": flow_packets()}
    ).selectExpr(
        *dimensions,
        f"""stack(2,
            true, saddr, 1L, bytes, packets,
            false, daddr, 0L, 0L, 0L) AS (is_source, host, {", ".join(TOTAL_COLUMNS)})""",
    )
    host_totals = endpoints.groupBy("is_source", "host", *dimensions).agg(
        *sum_traffic_totals()
    )
    grouping_sets = [
        ["is_source", "host", *dimensions[:depth]]
        for depth in range(len(dimensions) + 1)
    ]
    detail = (len(dimensions) - bit_count(grouping_id())).alias("detail")
    rolled_up = host_totals.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        detail, *sum_traffic_totals()
    )
    # Ensure that empty input still produces a grand total row of zeros.
    zero_totals = flows.sparkSession.sql(
        f"SELECT 0 AS detail, {', '.join(f'0L AS {name}' for name in TOTAL_COLUMNS)}"
    )
    return (
        rolled_up.unionByName(zero_totals, allowMissingColumns=True)
        .groupBy("detail", *dimensions)
        .agg(
            *sum_traffic_totals(),
            expr("count_if(is_source) AS sources"),
            expr("count_if(NOT is_source) AS destinations"),
        )
    )


def estimate_distinct_hosts(flows: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct host counts for each sensor and UTC date.

    The 7-day count is the union of the daily HyperLogLog sketches, so flows are scanned only once.
    """
    endpoints = flows.select(
        "sid",
        utc_date("stime").alias("day"),
        posexplode(array("saddr", "daddr")).alias("side", "host"),
    )
    daily_sketches = endpoints.groupBy("sid", "day").agg(
        expr("count_if(side = 0) AS flows"),
        hll_sketch_agg(xxhash64("host"), DISTINCT_SKETCH_BITS).alias("hosts"),
    )
    return (
        daily_sketches.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy("sid", date_add("day", "age").alias("flow_date"))
        .agg(
            expr("max(IF(age = 0, flows, NULL)) AS flow_count"),
            expr("max(IF(age = 0, hll_sketch_estimate(hosts), NULL)) AS day_hosts"),
            expr("hll_sketch_estimate(hll_union_agg(hosts)) AS week_hosts"),
        )
        .filter("flow_count IS NOT NULL")
    )


def estimate_size_quantiles(
    flows: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate flow size and duration percentiles for each application using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    duration_ms = expr("(unix_micros(ltime) - unix_micros(stime)) DIV 1000")
    app_quantiles = flows.groupBy("applabel").agg(
        count("*").alias("flow_count"),
        percentile_approx(flow_bytes(), probabilities, QUANTILE_ACCURACY).alias(
            "sizes"
        ),
        percentile_approx(duration_ms, probabilities, QUANTILE_ACCURACY).alias(
            "durations"
        ),
    )
    return app_quantiles.select(
        "*", posexplode(lit(list(percentiles))).alias("index", "per_cent")
    ).selectExpr(
        "applabel",
        "per_cent",
        "flow_count",
        "sizes[index] AS size_bytes",
        "durations[index] AS duration_ms",
    )


def find_frequent_services(
    flows: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find the services with at least ``min_share`` of all flows; false positives are at most ``tolerance`` below it.

    Each task keeps a fixed-size frequent-items sketch, so the long tail of services is never
    shuffled. A sketch tracking n items has an error below 3.5 / n of the total flow count.
    """
    threshold = min_share - tolerance / 2
    max_results = math.ceil(1 / (min_share - tolerance))
    max_items_tracked = max(math.ceil(10 / tolerance), max_results)
    sketch = flows.selectExpr(
        "count(*) AS flows",
        f"approx_top_k(concat(proto, ' ', dport, ' ', daddr), {max_results}, {max_items_tracked}) AS services",
    )
    services = sketch.selectExpr("flows", "inline(services)").filter(
        col("count") >= threshold * col("flows")
    )
    return services.withColumn("parts", split("item", " ", 3)).selectExpr(
        "parts[2] AS daddr",
        "bigint(parts[0]) AS proto",
        "bigint(parts[1]) AS dport",
        "count AS approx_flows",
    )
