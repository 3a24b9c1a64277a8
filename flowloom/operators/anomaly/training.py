"""Feature profiling and per-sensor denoising autoencoder training on all normal traffic.

Each task reduces its flows to small matrices of partial sums, which Spark aggregates. A pass therefore
shuffles no flows, is unaffected by skew across sensors, and gives the same model regardless of input
partitioning. Passes alternate: one solves the linear decoder exactly, the next takes a
Gauss-Newton step on the encoder with Kronecker-factored curvature (Martens and Grosse, ICML 2015).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, size, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowloom.functions.flows import FEATURE_COUNT, feature_vector
from flowloom.operators.anomaly.model import (
    ENCODING_WIDTH,
    NUM_NEIGHBORS,
    split_by_sensor,
    standardize,
)
from flowloom.operators.scaling import top_k_per_group
from flowloom.schemas import ANOMALY_MODEL_FIELDS, to_ddl
from flowloom.sources.tables import materialize, materialize_with_metric

TRAINED_MODEL = {
    **ANOMALY_MODEL_FIELDS,
    "flow_count": "bigint",
    "decoder_weights": "array<array<double>>",
    "decoder_bias": "array<double>",
    "loss": "double",
}

# Approximate number of sensors trained together; bounds the memory used by parameters and moment sums.
SENSORS_PER_GROUP = 1000

# Shapes of the moment matrices accumulated in each pass; each sums the outer products of two per-flow vectors.
_INPUTS = FEATURE_COUNT + 1
_HIDDEN = ENCODING_WIDTH + 1
MOMENT_SHAPES = {
    ("hidden", "hidden"): (_HIDDEN, _HIDDEN),
    ("target", "hidden"): (FEATURE_COUNT, _HIDDEN),
    ("clean", "clean"): (_HIDDEN, _HIDDEN),
    ("target", "clean"): (FEATURE_COUNT, _HIDDEN),
    ("target", "target"): (FEATURE_COUNT, FEATURE_COUNT),
    ("blame", "noisy"): (ENCODING_WIDTH, _INPUTS),
    ("noisy", "noisy"): (_INPUTS, _INPUTS),
    ("slope", "slope"): (ENCODING_WIDTH, ENCODING_WIDTH),
}
Moments = Mapping[tuple[str, str], np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters. ``noise`` is in standard deviations; each encoder step takes two passes over the flows."""

    model_name: str = "autoencoder"
    encoder_steps: int = 2
    step_size: float = 0.5
    noise: float = 0.1
    memory_size: int = 128
    seed: int = 0


def extract_normal_features(flows: DataFrame) -> DataFrame:
    """Return ``sid``, ``flow_id`` and ``features`` for every flow not labeled as an attack."""
    return flows.where("is_attack IS NOT true").select(
        "sid", "flow_id", feature_vector().alias("features")
    )


def compute_feature_profiles(examples: DataFrame) -> DataFrame:
    """Compute per-sensor ``flow_count`` and ``profile`` (each feature's mean, population stddev, min and max)."""
    feature_exprs = [f"features[{index}]" for index in range(FEATURE_COUNT)]
    stats_expr = ", ".join(
        f"struct(avg({expr}) AS mean_value, IF(min({expr}) = max({expr}), 0, stddev_pop({expr})) AS std_value, "
        f"min({expr}) AS min_value, max({expr}) AS max_value)"
        for expr in feature_exprs
    )
    return examples.groupBy("sid").agg(
        count("*").alias("flow_count"), F.expr(f"array({stats_expr})").alias("profile")
    )


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.hstack([values, np.ones((len(values), 1))])


def _solve_ridge(curvature: np.ndarray, rhs: np.ndarray, damping: float) -> np.ndarray:
    ridge = damping * max(np.trace(curvature) / len(curvature), 1e-12)
    return np.linalg.solve(curvature + ridge * np.eye(len(curvature)), rhs)


def _unit_noise(keys: np.ndarray, draw: int) -> np.ndarray:
    """Generate deterministic, unit-variance uniform noise from the flow keys and ``draw`` with SplitMix64 mixing."""
    counters = np.arange(
        draw * FEATURE_COUNT, (draw + 1) * FEATURE_COUNT, dtype=np.uint64
    )
    bits = keys.view(np.uint64)[:, None] + counters * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return bits.view(np.int64) * (math.sqrt(3) / 2**63)


@dataclass(frozen=True)
class Autoencoder:
    """One sensor's parameters during training. The last column of each layer is its bias."""

    flow_count: int
    means: np.ndarray
    stds: np.ndarray
    encoder: np.ndarray
    decoder: np.ndarray
    loss: float = math.inf

    @classmethod
    def initial(cls, flow_count: int, profile: np.ndarray, seed: int) -> Autoencoder:
        """Initialize with random orthogonal weights, scaled down for long-tailed features to avoid saturation."""
        means, stds, *extremes = profile.T
        max_z_scores = np.abs(standardize(np.array(extremes), means, stds)).max(axis=0)
        orthogonal_weights, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(ENCODING_WIDTH, _INPUTS))
        )
        encoder = orthogonal_weights * np.append(
            np.minimum(1.5, 6 / np.maximum(max_z_scores, 1)), 0.5
        )
        return cls(flow_count, means, stds, encoder, np.zeros((FEATURE_COUNT, _HIDDEN)))

    def encode(self, standardized: np.ndarray) -> np.ndarray:
        return np.tanh(_with_bias(standardized) @ self.encoder.T)

    def sums(self, features: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the moment sums for a batch of flows as one flat array, in ``MOMENT_SHAPES`` order."""
        target = standardize(features, self.means, self.stds)
        hidden = _with_bias(self.encode(target + noise))
        tanh_derivative = 1 - hidden[:, :-1] ** 2
        vectors = {
            "target": target,
            "noisy": _with_bias(target + noise),
            "hidden": hidden,
            "clean": _with_bias(self.encode(target)),
            "slope": tanh_derivative,
            "blame": (hidden @ self.decoder.T - target)
            @ self.decoder[:, :-1]
            * tanh_derivative,
        }
        return np.concatenate(
            [
                (vectors[left].T @ vectors[right]).ravel()
                for left, right in MOMENT_SHAPES
            ]
        )

    def with_best_decoder(self, moments: Moments) -> Autoencoder:
        """Return a copy with the least-squares decoder for noisy input and its loss on noise-free input."""
        decoder = _solve_ridge(
            moments["hidden", "hidden"], moments["target", "hidden"].T, damping=1e-4
        ).T
        decoder_terms = np.sum(
            (decoder @ moments["clean", "clean"] - 2 * moments["target", "clean"])
            * decoder
        )
        loss = (
            max(float(decoder_terms + np.trace(moments["target", "target"])), 0.0)
            / FEATURE_COUNT
        )
        return replace(self, decoder=decoder, loss=loss)

    def with_encoder_step(self, moments: Moments, step_size: float) -> Autoencoder:
        weights = self.decoder[:, :-1]
        step = _solve_ridge(
            weights.T @ weights * moments["slope", "slope"],
            moments["blame", "noisy"],
            damping=1e-2,
        )
        step = _solve_ridge(moments["noisy", "noisy"], step.T, damping=1e-2).T
        return replace(self, encoder=self.encoder - step_size * step, loss=math.inf)


def train_models(
    flows: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Train a model for each sensor with normal traffic and return one ``TRAINED_MODEL`` row per sensor.

    The memory holds the encodings of a pseudo-random sample of training flows. ``loss`` is the mean
    squared error of reconstructing all training flows from their noise-free encodings.
    """
    examples = materialize(
        extract_normal_features(flows).withColumn(
            "key", xxhash64("flow_id", lit(settings.seed))
        )
    )
    profiles, sensor_count = materialize_with_metric(
        compute_feature_profiles(examples), count("*")
    )
    num_groups = max(1, math.ceil(sensor_count / SENSORS_PER_GROUP))
    group_filters = [
        pmod(xxhash64("sid"), lit(num_groups)) == group for group in range(num_groups)
    ]
    trained_models = (
        _train_group(examples.where(in_group), profiles.where(in_group), settings)
        for in_group in group_filters
    )
    return reduce(DataFrame.unionByName, map(materialize, trained_models))


def filter_usable_models(trained_models: DataFrame) -> DataFrame:
    """Keep models with at least ``NUM_NEIGHBORS`` memory entries, dropping sensors with too few training flows."""
    return trained_models.where(size("memory_rows") >= NUM_NEIGHBORS).select(
        *ANOMALY_MODEL_FIELDS
    )


def _train_group(
    examples: DataFrame, profiles: DataFrame, settings: TrainingSettings
) -> DataFrame:
    models = {
        row.sid: Autoencoder.initial(
            row.flow_count, np.array(row.profile), settings.seed
        )
        for row in profiles.collect()
    }
    best_models = models
    for step in range(settings.encoder_steps + 1):
        moments = _compute_moments(examples, models, settings.noise, draw=step)
        models = {
            sid: model.with_best_decoder(moments[sid]) for sid, model in models.items()
        }
        best_models = {
            sid: min(best_models[sid], model, key=lambda candidate: candidate.loss)
            for sid, model in models.items()
        }
        if step < settings.encoder_steps:
            moments = _compute_moments(examples, models, settings.noise, draw=step)
            models = {
                sid: model.with_encoder_step(moments[sid], settings.step_size)
                for sid, model in models.items()
            }
    samples = top_k_per_group(
        examples, ["sid"], [col("key"), col("flow_id")], settings.memory_size
    )
    memory_features = samples.groupBy("sid").agg(
        F.expr("sort_array(collect_list(struct(rank_no, features))).features")
    )
    rows = [
        _build_model_row(sid, best_models[sid], np.array(features), settings.model_name)
        for sid, features in memory_features.collect()
    ]
    schema = StructType.fromDDL(to_ddl(TRAINED_MODEL))
    return examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _compute_moments(
    examples: DataFrame, models: Mapping[str, Autoencoder], noise_std: float, draw: int
) -> dict[str, Moments]:
    """Compute each sensor's ``MOMENT_SHAPES`` matrices, averaged over its flows, in a single pass."""
    broadcast_models = examples.sparkSession.sparkContext.broadcast(
        {sid: vars(model) for sid, model in models.items()}
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in batches:
            for sid, row_indices, features in split_by_sensor(
                batch["sid"], batch["features"]
            ):
                noise = noise_std * _unit_noise(
                    batch["key"].to_numpy()[row_indices], draw
                )
                totals[sid] += Autoencoder(**broadcast_models.value[sid]).sums(
                    features, noise
                )
        for sid, sums in totals.items():
            yield pa.record_batch(
                {"sid": [sid] * len(sums), "cell": np.arange(len(sums)), "value": sums}
            )

    partial_sums = examples.select("sid", "key", "features").mapInArrow(
        sum_partition, "sid string, cell bigint, value double"
    )
    totals = (
        partial_sums.groupBy("sid", "cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .to_pandas()
    )
    broadcast_models.unpersist()
    end_offsets = np.cumsum([math.prod(shape) for shape in MOMENT_SHAPES.values()])
    moments = {}
    for sid, sums in totals.sort_values("cell").groupby("sid")["value"]:
        blocks = np.split(sums.to_numpy() / models[sid].flow_count, end_offsets)
        moments[sid] = {
            name: block.reshape(shape)
            for (name, shape), block in zip(MOMENT_SHAPES.items(), blocks)
        }
    return moments


def _build_model_row(
    sid: str, model: Autoencoder, memory_features: np.ndarray, model_name: str
) -> dict[str, object]:
    arrays = {
        "means": model.means,
        "stds": model.stds,
        "weights": model.encoder[:, :-1],
        "bias": model.encoder[:, -1],
        "memory_rows": model.encode(
            standardize(memory_features, model.means, model.stds)
        ),
        "decoder_weights": model.decoder[:, :-1],
        "decoder_bias": model.decoder[:, -1],
    }
    params = {name: values.tolist() for name, values in arrays.items()}
    return {
        "sid": sid,
        "model_name": model_name,
        "flow_count": model.flow_count,
        "loss": model.loss,
        **params,
    }
