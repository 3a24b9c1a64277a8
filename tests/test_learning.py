"""Tests for model training, scoring, classification and clustering."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from flowloom.functions.flows import FEATURE_COUNT
from flowloom.operators.anomaly import training
from flowloom.operators.anomaly.drift import compute_feature_drift
from flowloom.operators.anomaly.learning import group_devices, predict_attacks
from flowloom.operators.anomaly.model import BLOCK_ROWS, Model
from flowloom.operators.anomaly.scoring import ModelSet
from flowloom.operators.anomaly.training import (
    TrainingSettings,
    train_models,
    filter_usable_models,
)
from flowloom.queries import anomalies
from flowloom.sources.tables import load_table
from tests import odd_tables
from tests.brute_force.scoring import (
    encode_flow,
    extract_features,
    standardize_features,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    make_flow,
    read_table,
    collect_rows,
    table,
    write_table,
)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_trained_models_match_feature_stats_and_reconstruct_flows(
    spark, folders, tables
):
    normal_by_sensor = defaultdict(list)
    for row in read_table(folders[tables], "flows"):
        if not row["is_attack"]:
            normal_by_sensor[row["sid"]].append(row)
    models = collect_rows(anomalies.train_anomaly_model(spark, folders[tables]))
    assert {model["sid"]: model["flow_count"] for model in models} == {
        sid: len(rows) for sid, rows in normal_by_sensor.items()
    }
    for model in models:
        flows = normal_by_sensor[model["sid"]]
        features = np.array([extract_features(row) for row in flows])
        np.testing.assert_allclose(
            [model["means"], model["stds"]],
            [features.mean(axis=0), features.std(axis=0)],
            atol=1e-9,
        )
        encodings = np.array([encode_flow(row, model) for row in flows])
        reconstructed = (
            encodings @ np.transpose(model["decoder_weights"]) + model["decoder_bias"]
        )
        assert model["loss"] == pytest.approx(
            np.mean(
                (reconstructed - [standardize_features(row, model) for row in flows])
                ** 2
            )
        )
        assert model["loss"] < 0.05
        assert len(model["memory_rows"]) == min(128, len(flows))
        assert all(
            np.abs(encodings - entry).sum(axis=1).min() < 1e-9
            for entry in model["memory_rows"]
        )


def test_training_is_independent_of_partitioning_and_sensor_grouping(
    spark, monkeypatch
):
    flows = load_table(spark, data_dir("sf0.001"), "flows")
    settings = TrainingSettings(encoder_steps=1)
    expected = collect_rows(train_models(flows, settings))
    untrained_models = train_models(flows, TrainingSettings(encoder_steps=0)).collect()
    assert sum(model["loss"] for model in expected) < sum(
        model.loss for model in untrained_models
    )
    monkeypatch.setattr(training, "SENSORS_PER_GROUP", 4)
    assert_same_rows(train_models(flows.repartition(5), settings), expected)


def test_trained_model_scores_injected_outlier_highest(spark):
    rng = random.Random(2)
    normal_flows = [
        make_flow(n, sbytes=rng.randint(90, 900), sport=rng.randint(40000, 50000))
        for n in range(300)
    ]
    flows = table(
        spark,
        "flows",
        [
            *normal_flows,
            make_flow(-1, sbytes=10**12, sport=7, is_attack=True),
            make_flow(-2, sid="new"),
        ],
    )
    models = train_models(flows)
    assert models.filter("sid = 'new'").first().loss == 0
    scores = dict(
        ModelSet(filter_usable_models(models))
        .score(flows)
        .select("flow_id", "score")
        .collect()
    )
    assert max(scores, key=scores.get) == -1
    assert scores[-2] == 0


def test_identical_flows_get_identical_scores():
    rng = np.random.default_rng(0)
    model = Model.unpack(rng.uniform(0.1, 1, 576 + 32 * 9))
    for row in rng.normal(size=(20, FEATURE_COUNT)):
        assert len(set(model.score(np.tile(row, (BLOCK_ROWS + 1, 1))))) == 1


@pytest.mark.parametrize(
    "change",
    [
        dict(bias=[0.0]),
        dict(memory_rows=[[0.0] * 32] * 2),
        dict(means=[float("nan")] * 16),
        dict(stds=None),
        dict(sid="007"),
    ],
)
def test_rejects_invalid_models(spark, change):
    first_model, *other_models = odd_tables.anomaly_models(random.Random(0))
    with pytest.raises(ValueError, match="exactly one model"):
        ModelSet(table(spark, "anomaly_models", [first_model | change, *other_models]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_classifier_ranks_held_out_attacks_above_benign_flows(spark, scale):
    labels = {
        row["flow_id"]: row["is_attack"]
        for row in read_table(data_dir(scale), "flows")
        if row["stime"].day >= 11
    }
    predictions = anomalies.classify_attack_flows(spark, data_dir(scale)).collect()
    assert sorted(row.flow_id for row in predictions) == sorted(labels)
    assert all(
        0 <= row.attack_probability <= 1
        and row.predicted_attack == (row.attack_probability >= 0.5)
        for row in predictions
    )
    attack_scores, benign_scores = (
        np.array(
            [
                row.attack_probability
                for row in predictions
                if labels[row.flow_id] is label
            ]
        )
        for label in (True, False)
    )
    assert np.mean(attack_scores[:, None] > benign_scores) >= 0.8


@pytest.mark.parametrize(
    "verdicts, share", [([None], 0), ([False, None], 0), ([True, True], 1)]
)
def test_classifier_falls_back_to_base_rate_when_a_class_is_missing(
    spark, verdicts, share
):
    train_df = table(
        spark,
        "flows",
        [make_flow(n, is_attack=label) for n, label in enumerate(verdicts)],
    )
    assert {
        row.attack_probability for row in predict_attacks(train_df, train_df).collect()
    } == {share}


@pytest.mark.parametrize("verdicts", [[True, False], [True, False, False]])
def test_classifier_handles_identical_flows(spark, verdicts):
    train_df = table(
        spark,
        "flows",
        [make_flow(n, is_attack=label) for n, label in enumerate(verdicts)],
    )
    (probability,) = {
        row.attack_probability for row in predict_attacks(train_df, train_df).collect()
    }
    assert 0 <= probability <= 1


def test_device_clusters_are_compact_with_exact_centroid_distances(spark, folders):
    features_by_device = defaultdict(list)
    for row in read_table(folders["sample"], "flows"):
        if row["saddr"].startswith(
            ("10.", "192.168.", *(f"172.{n}." for n in range(16, 32)))
        ):
            features_by_device[row["sid"], row["saddr"]].append(extract_features(row))
    devices = anomalies.cluster_devices(spark, folders["sample"]).collect()
    assert {(row.sid, row.saddr): row.flow_count for row in devices} == {
        key: len(rows) for key, rows in features_by_device.items()
    }
    means = np.array(
        [np.mean(features_by_device[row.sid, row.saddr], axis=0) for row in devices]
    )
    profiles = (means - means.mean(axis=0)) / means.std(axis=0)
    cluster_ids, assignments = np.unique(
        [row.cluster_no for row in devices], return_inverse=True
    )
    centroids = np.array(
        [
            profiles[assignments == cluster].mean(axis=0)
            for cluster in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(devices)), assignments]
    np.testing.assert_allclose(
        [row.distance for row in devices], assigned_distances, atol=1e-9
    )
    assert set(cluster_ids) <= set(range(8))
    assert np.sum(assigned_distances**2) <= np.sum(profiles**2) / 2
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.9


@pytest.mark.parametrize("count", [0, 1, 3])
def test_identical_device_profiles_have_zero_centroid_distance(spark, count):
    flows = [
        make_flow(0, saddr=f"10.0.0.{device}")
        for device in range(count)
        for _ in range(7**device)
    ]
    assert [
        row.distance for row in group_devices(table(spark, "flows", flows)).collect()
    ] == [0] * count


def test_backtest_finds_held_out_attacks(spark, folders):
    most_attacked = max(
        anomalies.backtest_anomaly_model(spark, folders["sample"]).collect(),
        key=lambda row: row.attacks,
    )
    assert most_attacked.auc >= 0.8


def test_backtest_does_not_leak_future_flows_into_training(spark, tmp_path):
    train_flows = [make_flow(n, n, sbytes=100 + n) for n in range(6)]
    holdout_flows = [
        make_flow(n, 90_000 + n, sid=sid, is_attack=False)
        for n, sid in enumerate(["north", "new"] * 5, 10)
    ]
    write_table(tmp_path / "flows.parquet", "flows", train_flows + holdout_flows)
    assert [
        (row.sid, row.reviewed)
        for row in anomalies.backtest_anomaly_model(spark, str(tmp_path)).collect()
    ] == [("north", 5)]


def test_saved_models_skip_only_single_flow_sensors(spark, tmp_path):
    write_table(
        tmp_path / "flows.parquet",
        "flows",
        [make_flow(9, sid="tiny")] + [make_flow(n, sbytes=n) for n in range(5)],
    )
    assert (
        anomalies.train_anomaly_model(
            spark, str(tmp_path), output=str(tmp_path)
        ).count()
        == 2
    )
    scored_flows = anomalies.score_flows(spark, str(tmp_path)).collect()
    assert {(row.sid, row.model_name != "") for row in scored_flows} == {
        ("north", True),
        ("tiny", False),
    }


def test_identical_distributions_have_zero_drift(spark):
    sizes = [1, 1, 5, 7000]
    flows = [make_flow(n, n, sbytes=size) for n, size in enumerate(sizes)]
    flows += [
        make_flow(n, n, sbytes=size, dport=22) for n, size in enumerate(sizes * 3, 100)
    ]
    drift = compute_feature_drift(
        table(spark, "flows", flows), col("flow_id") >= 100
    ).collect()
    assert {
        row.feature_no: (row.distance, row.drifted)
        for row in drift
        if row.distance != 0
    } == {14: (1, True)}
