"""Reference feature extraction and anomaly scoring, computed one flow at a time."""

import math
from collections import deque
from datetime import timedelta

import numpy as np


def extract_features(flow):
    metrics = [
        flow[name] for name in "sbytes dbytes spkts dpkts sdata ddata siat diat".split()
    ]
    duration_ms = (flow["ltime"] - flow["stime"]) / timedelta(milliseconds=1)
    *logs, log_duration = (
        math.log(1 + max(value, 0)) for value in [*metrics, duration_ms]
    )
    flags = [
        len(set(flow[f"{prefix}itcp"] + flow[f"{prefix}utcp"]) & set("FSRPAUEC"))
        for prefix in "sd"
    ]
    return np.array(
        [
            *logs,
            flow["sentropy"],
            flow["dentropy"],
            log_duration,
            flow["proto"],
            flow["sport"],
            flow["dport"],
            *flags,
        ]
    )


def standardize_features(flow, model):
    return np.array(
        [
            (value - mean) / std if std else 0
            for value, mean, std in zip(
                extract_features(flow), model["means"], model["stds"]
            )
        ]
    )


def encode_flow(flow, model):
    return np.tanh(
        np.dot(model["weights"], standardize_features(flow, model)) + model["bias"]
    )


def online_scores(flows, models, absorb_below=3):
    models_by_sensor = {model["sid"]: model for model in models}
    memories_by_host = {}
    for flow in sorted(flows, key=lambda flow: (flow["stime"], flow["flow_id"])):
        row = dict(
            flow_id=flow["flow_id"],
            sid=flow["sid"],
            model_name="",
            score=0.0,
            absorbed=False,
        )
        if model := models_by_sensor.get(flow["sid"]):
            memory = memories_by_host.setdefault(
                (flow["sid"], flow["saddr"]),
                deque(model["memory_rows"], len(model["memory_rows"])),
            )
            encoding = encode_flow(flow, model)
            dist1, dist2, dist3 = sorted(
                np.abs(np.array(memory) - encoding).sum(axis=1)
            )[:3]
            score = float(dist1 + dist2 / 2 + dist3 / 4) / 1.75
            row.update(
                model_name=model["model_name"],
                score=score,
                absorbed=score < absorb_below,
            )
            if row["absorbed"]:
                memory.append(encoding)
        yield row
