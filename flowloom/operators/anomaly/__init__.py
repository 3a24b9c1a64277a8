"""Anomaly detection: learn traffic baselines, score flows against them, and act on the scores."""
