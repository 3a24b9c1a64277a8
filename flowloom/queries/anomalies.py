"""Anomaly detection queries: feature extraction, training, scoring, alerting and evaluation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flowloom.functions.flows import feature_vector
from flowloom.functions.times import timestamp_literal
from flowloom.operators.anomaly import alerts, drift, learning, training
from flowloom.operators.anomaly.scoring import ModelSet
from flowloom.sources.storage import create_scratch_dir
from flowloom.sources.tables import load_table, save_table


def _load_scored_flows(
    spark: SparkSession, data_dir: str, modelled_only: bool = True
) -> DataFrame:
    models = ModelSet(load_table(spark, data_dir, "anomaly_models"))
    return models.score(
        load_table(spark, data_dir, "flows", spread=True), modelled_only
    )


def flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's 16-element feature vector for the anomaly model."""
    return load_table(spark, data_dir, "flows").select(
        "flow_id", "sid", feature_vector().alias("features")
    )


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation and range of every feature in each sensor's normal traffic."""
    profiles = training.compute_feature_profiles(
        training.extract_normal_features(load_table(spark, data_dir, "flows"))
    )
    features = profiles.selectExpr(
        "sid", "flow_count", "posexplode(profile) AS (index, statistics)"
    )
    return features.selectExpr(
        "sid", "index + 1 AS feature_no", "flow_count", "statistics.*"
    )


def measure_feature_drift(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Measure feature drift in each sensor's normal traffic from ``since`` (UTC) onward."""
    return drift.compute_feature_drift(
        load_table(spark, data_dir, "flows"), col("stime") >= timestamp_literal(since)
    )


def train_anomaly_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train one model per sensor, save them to ``<output>/trained``, and return the saved models.

    Models with enough memory rows for scoring are also saved to ``<output>/anomaly_models.parquet``.
    """
    output = output or create_scratch_dir(spark, "models")
    trained = save_table(
        training.train_models(load_table(spark, data_dir, "flows", spread=True)),
        f"{output}/trained",
    )
    save_table(
        training.filter_usable_models(trained), f"{output}/anomaly_models.parquet"
    )
    return trained.select(
        *"sid flow_count means stds weights bias decoder_weights decoder_bias memory_rows loss".split()
    )


def score_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flow by its distance from the normal traffic stored in its sensor's model."""
    return _load_scored_flows(spark, data_dir, modelled_only=False).select(
        "flow_id", "sid", "model_name", "score"
    )


def top_anomalies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` highest-scoring flows per sensor."""
    ranked = alerts.get_top_scoring_flows(_load_scored_flows(spark, data_dir), k)
    return ranked.select(
        "sid",
        "rank_no",
        "flow_id",
        "stime",
        "saddr",
        "daddr",
        "dport",
        "applabel",
        "score",
    )


def score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's 90th, 99th and 99.9th score percentiles as candidate alert thresholds."""
    return alerts.compute_score_quantiles(_load_scored_flows(spark, data_dir))


def evaluate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each sensor's model against analyst verdicts."""
    return alerts.evaluate_against_verdicts(_load_scored_flows(spark, data_dir))


def backtest_anomaly_model(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Train on flows before ``since`` (UTC), and evaluate the models against verdicts on the remaining flows."""
    flows = load_table(spark, data_dir, "flows", spread=True)
    is_recent = col("stime") >= timestamp_literal(since)
    models = ModelSet(
        training.filter_usable_models(training.train_models(flows.filter(~is_recent)))
    )
    return alerts.evaluate_against_verdicts(
        models.score(flows.filter(is_recent), modelled_only=True)
    )


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's bursts of high-scoring flows into incidents, one row per burst."""
    return alerts.group_incidents(_load_scored_flows(spark, data_dir))


def classify_attack_flows(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 3, 11)
) -> DataFrame:
    """Predict the attack probability of each flow from ``since`` (UTC) onward, training on earlier verdicts."""
    flows = load_table(spark, data_dir, "flows")
    is_recent = col("stime") >= timestamp_literal(since)
    predictions = learning.predict_attacks(
        flows.filter(~is_recent), flows.filter(is_recent)
    )
    return predictions.select("flow_id", "attack_probability", "predicted_attack")


def cluster_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster internal devices by traffic profile and report each device's distance from its peers."""
    return learning.group_devices(load_table(spark, data_dir, "flows"))
