"""DuckDB SQL for the traffic reports and threat-hunting queries that have exact, deterministic results."""

from flowloom.queries.records_sql import FLOW_DATE, tagged_flows_sql

TOTALS = """count(flow_id) AS flow_count, coalesce(sum(sbytes + dbytes), 0)::BIGINT AS total_bytes,
    coalesce(sum(spkts + dpkts), 0)::BIGINT AS total_packets"""

REMOTE_LOGINS = """
SELECT flow_id, sid, stime, saddr, daddr, dport, applabel, sbytes + dbytes AS total_bytes FROM flows
WHERE stime >= TIMESTAMPTZ '2024-03-04 06:00:00+00' AND stime < TIMESTAMPTZ '2024-03-11 18:00:00+00'
    AND proto = 6 AND dpkts > 0 AND (dport IN (22, 3389, 5900) OR split_part(applabel, '.', 1) = 'ssh')"""

TRAFFIC_PER_BUCKET = f"""
WITH placed AS (SELECT *, time_bucket(INTERVAL 5 MINUTES, stime) AS bucket_start FROM flows),
buckets AS (
    SELECT sid, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTES)) AS bucket_start
    FROM placed GROUP BY sid)
SELECT sid, bucket_start, {TOTALS} FROM buckets LEFT JOIN placed USING (sid, bucket_start) GROUP BY ALL"""

LINK_LOAD = """
WITH spread AS (
    SELECT *, greatest(sbytes, 0) + greatest(dbytes, 0) AS bytes, unnest(generate_series(
        time_bucket(INTERVAL 5 MINUTES, stime), greatest(stime, ltime - INTERVAL 1 MICROSECOND), INTERVAL 5 MINUTES))
        AS bucket_start
    FROM flows)
SELECT sid, bucket_start, count(*) AS active_flows, sum(bytes * IF(ltime <= stime, 1,
    (epoch_us(least(ltime, bucket_start + INTERVAL 5 MINUTES)) - epoch_us(greatest(stime, bucket_start)))
        / (epoch_us(ltime) - epoch_us(stime)))) * 8 / 300 AS bits_per_second
FROM spread GROUP BY ALL"""

TOP_TALKERS = f"""
WITH talkers AS (
    SELECT *, 'host' AS ranked_by, saddr AS talker FROM flows
    UNION ALL SELECT *, 'host', daddr FROM flows WHERE daddr != saddr
    UNION ALL SELECT *, 'pair', saddr || '>' || daddr FROM flows
    UNION ALL SELECT *, 'port', proto || '/' || dport FROM flows),
totals AS (SELECT sid, {FLOW_DATE} AS flow_date, ranked_by, talker, {TOTALS} FROM talkers GROUP BY ALL)
SELECT sid, flow_date, ranked_by,
    (row_number() OVER (PARTITION BY sid, flow_date, ranked_by ORDER BY total_bytes DESC, talker))::INT AS rank_no,
    talker, total_bytes, flow_count
FROM totals QUALIFY rank_no <= 10"""

TRAFFIC_ROLLUP = f"""
SELECT (3 - bit_count(grouping(sid, applabel, reason)))::INT AS detail, sid, applabel, reason, {TOTALS},
    count(DISTINCT saddr) AS sources, count(DISTINCT daddr) AS destinations
FROM flows GROUP BY ROLLUP (sid, applabel, reason)"""

TOP_DESTINATIONS = f"""
WITH totals AS (
    SELECT applabel, dcountry, dasn, dasnorg, sum(sbytes)::BIGINT AS bytes_sent, count(*) AS flow_count,
        count(DISTINCT saddr) AS sources
    FROM ({tagged_flows_sql("flows")}) WHERE (dasn, dasnorg, dcountry) != (0, '', '') GROUP BY ALL)
SELECT applabel,
    (row_number() OVER (PARTITION BY applabel ORDER BY bytes_sent DESC, dcountry, dasn, dasnorg))::INT AS rank_no,
    * EXCLUDE (applabel)
FROM totals QUALIFY rank_no <= 5"""

BEACONS = """
WITH gaps AS (
    SELECT *, epoch_us(stime)
        - epoch_us(lag(stime) OVER (PARTITION BY sid, saddr, daddr, proto, dport ORDER BY stime)) AS gap
    FROM (SELECT DISTINCT sid, saddr, daddr, proto, dport, stime FROM flows))
SELECT sid, saddr, daddr, proto, dport, count(*) AS contacts, min(stime) AS first_seen, max(stime) AS last_seen,
    avg(gap) / 1e6 AS mean_gap, stddev_pop(gap) / avg(gap) AS jitter
FROM gaps GROUP BY sid, saddr, daddr, proto, dport HAVING contacts >= 10 AND jitter < 0.1"""

VOLUME_SPIKES = """
WITH hours AS (
    SELECT sid, saddr, time_bucket(INTERVAL 1 HOUR, stime) AS hour_start, sum(greatest(sbytes, 0))::BIGINT AS bytes_sent
    FROM flows GROUP BY ALL),
looking_back AS (SELECT *, hour_start - to_hours(unnest(range(1, 25))) AS earlier_hour FROM hours),
baselines AS (
    SELECT sid, saddr, hour_start, bytes_sent, avg(coalesce(earlier, 0)) AS baseline_mean,
        stddev_pop(coalesce(earlier, 0)) AS baseline_std
    FROM looking_back LEFT JOIN (SELECT sid, saddr, hour_start AS earlier_hour, bytes_sent AS earlier FROM hours)
        USING (sid, saddr, earlier_hour)
    GROUP BY ALL HAVING count(earlier) >= 6 AND count(DISTINCT coalesce(earlier, 0)) > 1)
SELECT *, (bytes_sent - baseline_mean) / baseline_std AS z_score FROM baselines WHERE z_score > 6"""

NEW_CHANNELS = """
WITH baseline AS (SELECT * FROM flows WHERE stime < TIMESTAMPTZ '2024-03-11 00:00:00+00')
SELECT sid, saddr, daddr, proto, dport,
    CASE WHEN NOT EXISTS (FROM baseline WHERE sid = flows.sid AND saddr = flows.saddr) THEN 'new_host'
        WHEN NOT EXISTS (FROM baseline WHERE sid = flows.sid AND saddr = flows.saddr AND daddr = flows.daddr)
            THEN 'new_peer'
        ELSE 'new_service' END AS novelty,
    min(stime) AS first_seen, count(*) AS flow_count, sum(sbytes + dbytes)::BIGINT AS total_bytes
FROM flows ANTI JOIN baseline USING (sid, saddr, daddr, proto, dport) GROUP BY sid, saddr, daddr, proto, dport"""

CONTROL_ZONES = """
WITH RECURSIVE links AS (
    SELECT DISTINCT sid, unnest([saddr, daddr]) AS near, unnest([daddr, saddr]) AS far FROM flows
    WHERE dport IN (502, 20000, 44818) AND dpkts > 0 AND saddr != daddr),
connected AS (
    SELECT sid, near AS addr, near FROM links
    UNION SELECT sid, addr, far FROM connected JOIN links USING (sid, near))
SELECT * FROM (SELECT sid, addr, min(near) AS zone_addr, count(*) AS zone_size FROM connected GROUP BY ALL)
JOIN (SELECT sid, near AS addr, count(*) AS neighbors FROM links GROUP BY ALL) USING (sid, addr)"""

REACHABLE_HOSTS = """
WITH RECURSIVE hops AS (
    SELECT * FROM flows WHERE proto = 6 AND dport IN (22, 445, 3389, 5900) AND dpkts > 0 AND saddr != daddr),
chains AS (
    SELECT daddr AS addr, stime AS arrival, 1 AS hop_count FROM hops WHERE is_attack
    UNION SELECT daddr, stime, hop_count + 1 FROM chains JOIN hops ON saddr = addr AND stime > arrival)
SELECT addr, min(arrival) AS reached_at, min(hop_count) AS min_hops FROM chains GROUP BY addr"""
