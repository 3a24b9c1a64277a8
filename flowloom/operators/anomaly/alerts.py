"""Rankings, alert thresholds, incidents and model evaluation metrics computed from scored flows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    expr,
    floor,
    lag,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from flowloom.functions.times import bucket_index, to_micros, micros_between
from flowloom.operators.scaling import (
    LookupTable,
    cumulative_frame,
    sum_preceding,
    top_k_per_group,
)
from flowloom.sources.tables import materialize

ALERT_THRESHOLD = 8.0
INCIDENT_GAP = timedelta(minutes=30)
QUANTILE_ACCURACY = 20_000

HOST_KEYS = ["sid", "saddr"]
SLOT_KEYS = [*HOST_KEYS, "slot"]


def rounded_score() -> Column:
    """Round the score to six decimals so floating-point noise does not affect ties or threshold checks."""
    return F.round("score", 6)


def get_top_scoring_flows(scored_flows: DataFrame, k: int = 20) -> DataFrame:
    """Return each sensor's top ``k`` flows by score with ``rank_no``, breaking ties by lowest ``flow_id``."""
    rounded_flows = scored_flows.withColumn("level", rounded_score())
    return top_k_per_group(
        rounded_flows, ["sid"], [desc("level"), asc("flow_id")], k
    ).drop("level")


def compute_score_quantiles(
    scored_flows: DataFrame, per_milles: Sequence[int] = (900, 990, 999)
) -> DataFrame:
    """Approximate each sensor's score quantiles with a mergeable sketch, as candidate alert thresholds."""
    quantiles = percentile_approx(
        "score", [per_mille / 1000 for per_mille in per_milles], QUANTILE_ACCURACY
    )
    sensor_stats = scored_flows.groupBy("sid").agg(
        count("*").alias("flow_count"), quantiles.alias("thresholds")
    )
    return sensor_stats.select(
        "*", posexplode(lit(list(per_milles))).alias("index", "per_mille")
    ).selectExpr("sid", "per_mille", "flow_count", "thresholds[index] AS threshold")


def evaluate_against_verdicts(
    scored_flows: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compute precision, recall and exact ROC AUC per sensor on reviewed flows.

    AUC requires the number of benign flows below each score. This cumulative count is computed
    within narrow score buckets and then across buckets, so no task sorts all of a sensor's scores.
    """
    score_counts = (
        scored_flows.filter("is_attack IS NOT NULL")
        .groupBy("sid", rounded_score().alias("level"))
        .agg(
            expr("count_if(is_attack) AS attacks"),
            expr("count_if(NOT is_attack) AS harmless"),
        )
        .withColumn("band", floor(col("level") * 100))
        .withColumn(
            "below",
            sum_preceding(
                "harmless", Window.partitionBy("sid", "band").orderBy("level")
            ),
        )
    )
    is_alert = col("level") >= threshold
    bucket_totals = score_counts.groupBy("sid", "band").agg(
        F.sum("attacks").alias("attacks"),
        F.sum("harmless").alias("harmless"),
        F.sum(when(is_alert, col("attacks")).otherwise(0)).alias("true_alerts"),
        F.sum(when(is_alert, col("harmless")).otherwise(0)).alias("false_alerts"),
        expr("sum(attacks * (below + harmless / 2)) AS wins"),
    )
    sensor_totals = (
        bucket_totals.withColumn(
            "below",
            sum_preceding("harmless", Window.partitionBy("sid").orderBy("band")),
        )
        .groupBy("sid")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("attacks", "harmless", "true_alerts", "false_alerts")
            ],
            expr("sum(wins + attacks * double(below)) AS wins"),
        )
    )
    return sensor_totals.selectExpr(
        "sid",
        "attacks + harmless AS reviewed",
        "attacks",
        "true_alerts",
        "false_alerts",
        "try_divide(true_alerts, true_alerts + false_alerts) AS alert_precision",
        "try_divide(true_alerts, attacks) AS alert_recall",
        "try_divide(wins, attacks * double(harmless)) AS auc",
    )


def group_incidents(
    scored_flows: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    gap: timedelta = INCIDENT_GAP,
) -> DataFrame:
    """Sessionize each host's alerts into incidents that end after ``gap`` without an alert.

    Alerts in the same ``gap``-long time slot always belong to one incident. They are therefore
    pre-aggregated per slot, so only a host's slots need sorting, regardless of its alert volume.
    """
    return build_incidents(
        materialize(aggregate_alert_contacts(scored_flows, threshold, gap)), gap
    )


def _alert_aggregates() -> list[Column]:
    agg_funcs = {"started": F.min, "ended": F.max, "alerts": F.sum, "peak": F.min}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def aggregate_alert_contacts(
    scored_flows: DataFrame,
    threshold: float,
    gap: timedelta,
    peak_columns: Sequence[str] = (),
) -> DataFrame:
    """Aggregate alerts by host, time slot and peer; ``peak`` holds the top alert's ID, score and ``peak_columns``."""
    peak = struct((-rounded_score()).alias("rank"), "flow_id", "score", *peak_columns)
    alert_columns = {
        "slot": bucket_index("stime", gap),
        "started": col("stime"),
        "ended": col("stime"),
        "alerts": lit(1),
    }
    return merge_contacts(
        scored_flows.filter(rounded_score() >= threshold).withColumns(
            alert_columns | {"peak": peak}
        )
    )


def merge_contacts(contacts: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`aggregate_alert_contacts` by host, time slot and peer."""
    return contacts.groupBy(*SLOT_KEYS, "daddr").agg(*_alert_aggregates())


def build_incidents(contacts: DataFrame, gap: timedelta) -> DataFrame:
    """Build one row per incident from the materialized output of :func:`aggregate_alert_contacts`."""
    host_window = Window.partitionBy(*HOST_KEYS).orderBy("slot")
    is_same_incident = micros_between(
        lag("ended").over(host_window), "started"
    ) <= to_micros(gap)
    slot_incidents = (
        contacts.groupBy(*SLOT_KEYS)
        .agg(*_alert_aggregates())
        .withColumn("opening_slot", when(is_same_incident, None).otherwise(col("slot")))
        .select(
            *SLOT_KEYS,
            F.max("opening_slot").over(cumulative_frame(host_window)).alias("incident"),
        )
    )
    peak_exprs = [
        f"peak.{name} AS peak_{name}"
        for name in contacts.schema["peak"].dataType.names[1:]
    ]
    return (
        LookupTable.of(slot_incidents)
        .join_to(contacts, SLOT_KEYS)
        .groupBy(*HOST_KEYS, "incident")
        .agg(*_alert_aggregates(), count_distinct("daddr").alias("peers"))
        .selectExpr(*HOST_KEYS, "started", "ended", "alerts", "peers", *peak_exprs)
    )
