"""Feature drift detection between a sensor's recent normal traffic and its training baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, posexplode, signum, sqrt

from flowloom.functions.flows import feature_vector
from flowloom.operators.scaling import LookupTable, cumulative_frame, sum_preceding
from flowloom.sources.tables import materialize

# The critical value of the Kolmogorov distribution at the 1% significance level.
KS_CRITICAL_VALUE = 1.63
BANDS_PER_UNIT = 32


def compute_feature_drift(flows: DataFrame, is_recent: Column) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on recent and baseline normal flows, per sensor and feature.

    The statistic is the exact maximum difference between the two empirical CDFs. Cumulative sums are
    computed within narrow value buckets and then across buckets, so no task sorts all of a sensor's values
    for a feature. The sums are integers over a common denominator, so identical distributions give exactly 0.
    """
    feature_keys = ["sid", "feature_no"]
    count_columns = ["baseline_count", "recent_count"]
    normal_flows = flows.filter("is_attack IS NOT true")
    feature_values = normal_flows.select(
        "sid",
        is_recent.alias("is_recent"),
        posexplode(feature_vector()).alias("index", "value"),
    )
    value_counts = materialize(
        feature_values.groupBy("sid", expr("index + 1 AS feature_no"), "value").agg(
            expr("count_if(NOT is_recent) AS baseline"),
            expr("count_if(is_recent) AS recent"),
        )
    )
    sample_sizes = (
        value_counts.filter("feature_no = 1")
        .groupBy("sid")
        .sum("baseline", "recent")
        .toDF("sid", *count_columns)
    )
    bucket_window = cumulative_frame(
        Window.partitionBy(*feature_keys, "band").orderBy("value")
    )
    bucket_stats = (
        LookupTable.of(sample_sizes.filter("baseline_count > 0 AND recent_count > 0"))
        .join_to(value_counts, ["sid"])
        .withColumn(
            "step",
            expr(
                "baseline * recent_count::decimal(18, 0) - recent * baseline_count::decimal(18, 0)"
            ),
        )
        .withColumn(
            "band", floor(signum("value") * log1p(F.abs("value")) * BANDS_PER_UNIT)
        )
        .withColumn("gap", F.sum("step").over(bucket_window))
        .groupBy(*feature_keys, "band", *count_columns)
        .agg(
            *map(
                expr, ["sum(step) AS step", "min(gap) AS lowest", "max(gap) AS highest"]
            ),
            *[
                expr(f"sum(value * {period}) AS {period}_sum")
                for period in ("baseline", "recent")
            ],
        )
    )
    max_gap_expr = "double(max(greatest(abs(before + lowest), abs(before + highest))))"
    feature_stats = (
        bucket_stats.withColumn(
            "before",
            sum_preceding("step", Window.partitionBy(*feature_keys).orderBy("band")),
        )
        .groupBy(*feature_keys, *count_columns)
        .agg(
            *[
                expr(f"sum({period}_sum) / {period}_count AS {period}_mean")
                for period in ("baseline", "recent")
            ],
            expr(
                f"{max_gap_expr} / (double(baseline_count) * recent_count) AS distance"
            ),
        )
    )
    sample_size_factor = sqrt(1 / col("baseline_count") + 1 / col("recent_count"))
    return feature_stats.withColumn(
        "drifted", col("distance") > KS_CRITICAL_VALUE * sample_size_factor
    )
