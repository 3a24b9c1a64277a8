"""DuckDB SQL for the queries on DNS and certificate sightings."""

_ANSWERS = "SELECT * REPLACE (lower(rr_name) AS rr_name) FROM dns_sightings WHERE is_response AND rr_value IS NOT NULL"
_CERTIFICATES = (
    "SELECT * FROM cert_sightings WHERE issuer IS NOT NULL AND serial_no IS NOT NULL"
)

DNS_RUNS = f"""
WITH numbered AS (
    SELECT *,
        (row_number() OVER (PARTITION BY hour_start, rr_name, rr_type, rr_value ORDER BY ts) + 1023) // 1024 AS run_no
    FROM (SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start FROM ({_ANSWERS})))
SELECT hour_start, rr_name, rr_type, rr_value, run_no, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hits
FROM numbered GROUP BY ALL"""

HOURLY_CERTIFICATES = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, issuer, serial_no,
    min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hits
FROM ({_CERTIFICATES}) GROUP BY ALL"""

PASSIVE_DNS = f"""
SELECT rr_name, rr_type, rr_value, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hits,
    count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) AS days_seen,
    first(ttl ORDER BY ts DESC, ttl DESC NULLS LAST) AS last_ttl
FROM ({_ANSWERS}) GROUP BY ALL"""

DESTINATION_NAMES = f"""
SELECT flows.flow_id, daddr, rr_name AS dns_name, ts AS resolved_at
FROM flows LEFT JOIN (SELECT * FROM ({_ANSWERS}) WHERE rr_type IN (1, 28))
    ON rr_value = daddr AND ts BETWEEN stime - INTERVAL 24 HOURS AND stime
QUALIFY row_number() OVER (PARTITION BY flows.flow_id ORDER BY ts DESC, rr_name) = 1"""

CNAME_CHAINS = f"""
WITH RECURSIVE aliases AS (
    SELECT rr_name AS name, first(lower(rr_value) ORDER BY ts DESC, lower(rr_value)) AS target
    FROM ({_ANSWERS}) WHERE rr_type = 5 GROUP BY rr_name),
walks AS (
    SELECT name AS alias_name, target, [name] AS visited FROM aliases
    UNION ALL
    SELECT alias_name, aliases.target, list_append(visited, name)
    FROM walks JOIN aliases ON name = walks.target WHERE NOT list_contains(visited, name)),
ends AS (
    SELECT alias_name, target AS final_name, len(visited)::INT AS hops FROM walks
    WHERE target NOT IN (SELECT name FROM aliases)),
resolved AS (
    SELECT rr_name AS final_name, list(DISTINCT rr_value ORDER BY rr_value) AS addresses
    FROM ({_ANSWERS}) WHERE rr_type IN (1, 28) GROUP BY rr_name)
SELECT name AS alias_name, final_name, hops, hops IS NULL AS in_loop, coalesce(addresses, []) AS addresses
FROM aliases LEFT JOIN ends ON name = alias_name LEFT JOIN resolved USING (final_name)"""

SUSPECT_CERTIFICATES = f"""
SELECT issuer, serial_no, count(*) AS sightings, count(*) FILTER (ts > not_after) AS expired,
    count(*) FILTER (ts < not_before) AS premature, coalesce(bool_or(subject = issuer), false) AS self_issued,
    count(DISTINCT daddr) AS server_count, count(DISTINCT saddr) AS client_count, max(ts) AS last_seen
FROM (SELECT DISTINCT * FROM ({_CERTIFICATES})) LEFT JOIN flows USING (flow_id)
GROUP BY issuer, serial_no HAVING self_issued OR expired + premature > 0"""

ZONE_PROFILES = """
WITH asked AS (
    SELECT flow_id, ts, lower(rr_name) AS name, string_split(name, '.') AS labels,
        labels[-2] || '.' || labels[-1] AS dns_zone, length(array_to_string(labels[:-3], '')) AS carried,
        row_number() OVER (PARTITION BY lower(rr_name)) = 1 AS is_first
    FROM dns_sightings WHERE NOT is_response AND rr_section = 0 AND len(labels) >= 3)
SELECT dns_zone, count(*) AS questions, count(DISTINCT name) AS name_count,
    count(*) FILTER (is_first AND carried >= 50) AS long_names, sum(carried) FILTER (is_first)::BIGINT AS carried_chars,
    count(DISTINCT (sid, saddr)) FILTER (sid IS NOT NULL) AS client_count,
    min(ts) AS first_seen, max(ts) AS last_seen, long_names >= 5 AS suspect
FROM asked LEFT JOIN flows USING (flow_id) GROUP BY dns_zone"""
