"""DuckDB reference SQL for the anomaly queries with exact, deterministic results."""

from __future__ import annotations

_FEATURES = """list_concat(
    [ln(1 + greatest(amount, 0)::DOUBLE) FOR amount IN [sbytes, dbytes, spkts, dpkts, sdata, ddata, siat, diat]],
    [sentropy, dentropy, ln(1 + greatest(epoch_ms(ltime) - epoch_ms(stime), 0)), proto, sport, dport],
    [len(list_intersect(string_split(flags, ''), string_split('FSRPAUEC', '')))
        FOR flags IN [sitcp || sutcp, ditcp || dutcp]]
)::DOUBLE[]"""


def scored_flows_sql(flows: str) -> str:
    """Build a query that adds ``model_name``, ``score`` and ``has_model`` to the ``flows`` relation."""
    return f"""
    WITH standardized AS (
        SELECT flow AS record, models.*,
            [IF(stds[n] != 0, (features[n] - means[n]) / stds[n], 0) FOR n IN range(1, 17)] AS z
        FROM (SELECT *, {_FEATURES} AS features FROM {flows}) flow LEFT JOIN anomaly_models models USING (sid)),
    encoded AS (
        SELECT record, model_name, memory_rows,
            [tanh(unit[1] + list_dot_product(unit[2], z)) FOR unit IN list_zip(bias, weights)] AS encoding
        FROM standardized),
    measured AS (
        SELECT record, model_name,
            list_sort([list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(entry, encoding)])
                FOR entry IN memory_rows]) AS d
        FROM encoded),
    weighed AS (SELECT *, (d[1] + 0.5 * d[2] + 0.25 * d[3]) / 1.75 AS distance FROM measured)
    SELECT record.*, coalesce(model_name, '') AS model_name, IF(distance >= 1e-9, distance, 0) AS score,
        model_name IS NOT NULL AS has_model
    FROM weighed"""


_SCORED_FLOWS = scored_flows_sql("flows")

FEATURE_VECTORS = f"SELECT flow_id, sid, {_FEATURES} AS features FROM flows"

FEATURE_PROFILES = f"""
SELECT sid, feature_no, count(*) AS flow_count, avg(value) AS mean_value,
    IF(count(DISTINCT value) = 1, 0, stddev_pop(value)) AS std_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT sid, unnest(range(1, 17))::INT AS feature_no, unnest({_FEATURES}) AS value
    FROM flows WHERE is_attack IS NOT true)
GROUP BY ALL"""

SCORES = f"SELECT flow_id, sid, model_name, score FROM ({_SCORED_FLOWS})"

HIGHEST_SCORES = f"""
SELECT sid, (row_number() OVER (PARTITION BY sid ORDER BY round(score, 6) DESC, flow_id))::INT AS rank_no,
    flow_id, stime, saddr, daddr, dport, applabel, score
FROM ({_SCORED_FLOWS}) WHERE has_model QUALIFY rank_no <= 20"""

AGREEMENT_WITH_VERDICTS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY sid ORDER BY level)
        + (count(*) OVER (PARTITION BY sid, level) - 1) / 2 AS mid_rank
    FROM (SELECT sid, is_attack, round(score, 6) AS level FROM ({_SCORED_FLOWS}) WHERE has_model AND is_attack IS NOT NULL))
SELECT sid, count(*) AS reviewed, count(*) FILTER (is_attack) AS attacks,
    count(*) FILTER (level >= 8 AND is_attack) AS true_alerts,
        count(*) FILTER (level >= 8 AND NOT is_attack) AS false_alerts,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
        true_alerts / nullif(attacks, 0) AS alert_recall,
    (sum(mid_rank) FILTER (is_attack) - attacks * (attacks + 1) / 2) / nullif(attacks * (reviewed - attacks), 0) AS auc
FROM ranked GROUP BY sid"""

INCIDENTS = f"""
WITH alerts AS (
    SELECT *, stime > lag(stime) OVER (PARTITION BY sid, saddr ORDER BY stime) + INTERVAL 30 MINUTES AS after_gap
    FROM ({_SCORED_FLOWS}) WHERE round(score, 6) >= 8),
numbered AS (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sid, saddr ORDER BY stime) AS incident
    FROM alerts)
SELECT sid, saddr, min(stime) AS started, max(stime) AS ended, count(*) AS alerts, count(DISTINCT daddr) AS peers,
    first(flow_id ORDER BY round(score, 6) DESC, flow_id) AS peak_flow_id,
    first(score ORDER BY round(score, 6) DESC, flow_id) AS peak_score
FROM numbered GROUP BY sid, saddr, incident"""

FEATURE_DRIFT = f"""
WITH observed AS (
    SELECT sid, stime >= TIMESTAMPTZ '2024-03-11 00:00:00Z' AS is_recent,
        unnest(range(1, 17))::INT AS feature_no, unnest({_FEATURES}) AS value
    FROM flows WHERE is_attack IS NOT true),
compared AS (
    SELECT *, abs(sum(is_recent::INT) OVER so_far / sum(is_recent::INT) OVER whole
        - sum(1 - is_recent::INT) OVER so_far / sum(1 - is_recent::INT) OVER whole) AS gap
    FROM observed
    WINDOW whole AS (PARTITION BY sid, feature_no), so_far AS (PARTITION BY sid, feature_no ORDER BY value))
SELECT sid, feature_no, count(*) FILTER (NOT is_recent) AS baseline_count, count(*) FILTER (is_recent) AS recent_count,
    avg(value) FILTER (NOT is_recent) AS baseline_mean, avg(value) FILTER (is_recent) AS recent_mean,
    max(gap) AS distance, distance > 1.63 * sqrt(1 / baseline_count + 1 / recent_count) AS drifted
FROM compared GROUP BY sid, feature_no HAVING baseline_count > 0 AND recent_count > 0"""
