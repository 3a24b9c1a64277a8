"""Supervised attack prediction and unsupervised device clustering on flow features, using MLlib."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    zip_with,
)

from flowloom.functions.addresses import is_private
from flowloom.functions.flows import FEATURE_COUNT, feature_vector
from flowloom.sources.tables import materialize, materialize_with_metric

# A standard deviation below this fraction of the mean is floating-point noise in a constant feature.
NOISE_FLOOR = 1e-12

TREES, TREE_DEPTH = 40, 8

# Novelty adds less than this to the attack probability, so it never predicts an attack by itself.
MAX_NOVELTY_WEIGHT = 0.5
VALIDATION_FRACTION = 0.5

# The squared distance per feature at which a flow's novelty score is 0.5.
NOVEL_DISTANCE = 4.0
MIN_VARIANCE = 0.01


def predict_attacks(history: DataFrame, flows: DataFrame) -> DataFrame:
    """Train on the verdicts in ``history`` and add ``attack_probability`` and ``predicted_attack`` to ``flows``.

    A random forest detects known attack types and averages out label noise. It cannot detect unseen
    types, so a novelty term raises the probability of flows that differ from benign traffic. The novelty
    weight is fitted by least squares on a time-based holdout of ``history``, using models trained on its
    earlier flows. Unless both classes are present, every flow gets the observed attack rate.
    """
    labeled_flows = materialize(
        history.filter("is_attack IS NOT NULL").select(
            feature_vector().alias("values"),
            expr("double(is_attack) AS label"),
            unix_micros("stime").alias("at"),
        )
    )
    predictions = _fit_and_score(
        labeled_flows, flows.withColumn("values", feature_vector())
    )
    probability = col("prediction") + _estimate_novelty_weight(labeled_flows) * col(
        "surprise"
    )
    return predictions.select(
        *flows.columns, probability.alias("attack_probability")
    ).selectExpr("*", "attack_probability >= 0.5 AS predicted_attack")


def _estimate_novelty_weight(labeled_flows: DataFrame) -> float:
    (cutoff,) = labeled_flows.select(
        percentile_approx("at", 1 - VALIDATION_FRACTION)
    ).first()
    validation = _fit_and_score(
        labeled_flows.filter(col("at") <= cutoff),
        labeled_flows.filter(col("at") > cutoff),
    )
    (weight,) = validation.selectExpr(
        "try_divide(sum((label - prediction) * surprise), sum(pow(surprise, 2)))"
    ).first()
    return min(max(weight or 0.0, 0.0), MAX_NOVELTY_WEIGHT)


def _fit_and_score(labeled_flows: DataFrame, flows: DataFrame) -> DataFrame:
    """Fit a random forest, then add ``prediction`` and ``surprise = (1 - prediction) * novelty`` to ``flows``."""
    attack_count, benign_count = labeled_flows.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not attack_count or not benign_count:
        return flows.withColumns(
            {"prediction": lit(1.0 if attack_count else 0.0), "surprise": lit(0.0)}
        )
    examples = labeled_flows.withColumn("features", array_to_vector("values"))
    # Regression on 0/1 labels estimates the probability directly.
    forest = RandomForestRegressor(
        numTrees=TREES, maxDepth=TREE_DEPTH, minInstancesPerNode=2, seed=0
    ).fit(examples)
    predictions = forest.transform(
        flows.withColumn("features", array_to_vector("values"))
    )
    if benign_count == 1:
        return predictions.withColumn("surprise", lit(0.0))
    return _with_novelty(predictions, examples.filter("label = 0")).selectExpr(
        "*", "(1 - prediction) * novelty AS surprise"
    )


def _with_novelty(flows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``novelty``, which grows from 0 to 1 with the Mahalanobis distance of ``features`` from ``baseline``."""
    scaler = StandardScaler(withMean=True, inputCol="features", outputCol="scaled").fit(
        baseline
    )
    pca = PCA(k=FEATURE_COUNT, inputCol="scaled", outputCol="rotated").fit(
        scaler.transform(baseline)
    )
    variances = (
        np.nan_to_num(pca.explainedVariance.toArray()) * scaler.std.numNonzeros()
        + MIN_VARIANCE
    )
    terms = zip_with(
        vector_to_array("rotated"),
        lit(variances.tolist()),
        lambda value, variance: value * value / variance,
    )
    mean_squared_distance = (
        aggregate(terms, lit(0.0), lambda acc, term: acc + term) / FEATURE_COUNT
    )
    novelty = 1 - NOVEL_DISTANCE / (NOVEL_DISTANCE + mean_squared_distance)
    return pca.transform(scaler.transform(flows)).withColumn("novelty", novelty)


def _aggregate_per_feature(agg_func: str, array_column: str) -> Column:
    return expr(
        f"array({', '.join(f'{agg_func}({array_column}[{index}])' for index in range(FEATURE_COUNT))})"
    )


def group_devices(flows: DataFrame, num_clusters: int = 8, seed: int = 0) -> DataFrame:
    """Cluster internal devices with k-means on their standardized mean features.

    ``distance`` is a device's Euclidean distance from its cluster centroid; large values indicate outliers.
    """
    internal_flows = flows.filter(is_private(col("saddr"))).select(
        "sid", "saddr", feature_vector().alias("features")
    )
    devices, (device_count, means, stds) = materialize_with_metric(
        internal_flows.groupBy("sid", "saddr").agg(
            count("*").alias("flow_count"),
            _aggregate_per_feature("avg", "features").alias("mean"),
        ),
        struct(
            count("*"),
            _aggregate_per_feature("avg", "mean"),
            _aggregate_per_feature("stddev_pop", "mean"),
        ),
    )
    varying_indices = [
        index
        for index in range(FEATURE_COUNT)
        if device_count and stds[index] > NOISE_FLOOR * abs(means[index])
    ]
    scaled = [
        (col("mean")[i] - means[i]) / stds[i] if i in varying_indices else lit(0.0)
        for i in range(FEATURE_COUNT)
    ]
    profiles = devices.withColumn("profile", array(*scaled)).withColumn(
        "features", array_to_vector("profile")
    )
    if varying_indices:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=50, tol=1e-2, predictionCol="cluster_no"
        )
        clustered = kmeans.fit(profiles).transform(profiles)
    else:
        clustered = profiles.withColumn("cluster_no", lit(0))
    # One row per cluster, so this is safe to broadcast.
    centroids = broadcast(
        clustered.groupBy("cluster_no").agg(
            _aggregate_per_feature("avg", "profile").alias("center")
        )
    )
    distance_expr = "sqrt(aggregate(zip_with(profile, center, (a, b) -> pow(a - b, 2)), 0D, (total, term) -> total + term))"
    return clustered.join(centroids, "cluster_no").selectExpr(
        "sid", "saddr", "flow_count", "cluster_no", f"{distance_expr} AS distance"
    )
