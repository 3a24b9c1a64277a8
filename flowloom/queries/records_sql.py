"""DuckDB SQL for the queries that validate, enrich, export and maintain flow records."""

from __future__ import annotations

from flowloom.operators.flow_json import JSON_KEY_TO_COLUMN, LABEL_KEY, EXPORT_PROFILES
from flowloom.queries.inspection_sql import EXTRACTED_VALUES, LABELS
from flowloom.queries.sightings_sql import HOURLY_CERTIFICATES, DNS_RUNS
from flowloom.schemas import FLOW_RECORD_FIELDS

FLOW_DATE = "(stime AT TIME ZONE 'UTC')::DATE"
_PRIVATE_PREFIXES = [
    "10.",
    "192.168.",
    *(f"172.{second_octet}." for second_octet in range(16, 32)),
]
_IS_PRIVATE = (
    "("
    + " OR ".join(f"starts_with(addr, '{prefix}')" for prefix in _PRIVATE_PREFIXES)
    + ")"
)


def _address_counts_sql(flows: str) -> str:
    return f"SELECT addr, count(*) AS uses FROM (SELECT unnest([saddr, daddr]) AS addr FROM {flows}) GROUP BY addr"


def _address_keys_sql(addresses: str) -> str:
    """Build SQL that adds ``ip_key`` and ``ip_version`` to a relation by splitting ``addr`` into octets and hextets."""
    return f"""
    WITH tails AS (
        SELECT *, IF(contains(addr, ':'), addr, '::ffff:' || addr) AS long_form,
            string_split(split_part(addr, ':', -1), '.') AS octets,
            len(octets) = 4
                AND list_bool_and([n IS NOT DISTINCT FROM try_cast(n AS UTINYINT)::TEXT FOR n IN octets]) AS dotted,
            [printf('%02x', try_cast(n AS UTINYINT)) FOR n IN octets] AS pairs
        FROM ({addresses})),
    halves AS (
        SELECT *, [IF(half = '', [], string_split(half, ':')) FOR half IN string_split(IF(dotted,
            regexp_replace(long_form, '[^:]*$', '') || pairs[1] || pairs[2] || ':' || pairs[3] || pairs[4],
            addr), '::')] AS parts
        FROM tails),
    keys AS (
        SELECT * EXCLUDE (long_form, octets, dotted, pairs, parts), IF(
            (len(parts) = 1 AND len(parts[1]) = 8 OR len(parts) = 2 AND len(flatten(parts)) < 8)
                AND len([g FOR g IN flatten(parts) IF NOT regexp_full_match(g, '[0-9a-fA-F]{{1,4}}')]) = 0,
            array_to_string([lpad(lower(g), 4, '0') FOR g IN
                list_concat(parts[1], ['0' FOR n IN range(8 - len(flatten(parts)))], parts[2])], ''),
            NULL) AS ip_key
        FROM halves)
    SELECT *, CASE WHEN ip_key LIKE '00000000000000000000ffff%' THEN 4 WHEN ip_key IS NOT NULL THEN 6 END AS ip_version
    FROM keys"""


def _prefix_ranges_sql(prefixes: str) -> str:
    def range_bound_sql(mask_operation: str, pad_digit: str) -> str:
        boundary_nibble = f"printf('%x', ('0x' || (ip_key || '0')[bits // 4 + 1])::INT {mask_operation})"
        return f"rpad(ip_key[:bits // 4] || {boundary_nibble}, 32, '{pad_digit}')"

    return f"""
    SELECT *, {range_bound_sql("& (240 >> bits % 4)", "0")} AS first_key, {range_bound_sql("| (15 >> bits % 4)", "f")} AS last_key FROM (
        SELECT * REPLACE (IF(contains(network, ':'), 6, 4) AS ip_version),
            try_cast(split_part(network, '/', 2) AS INT) AS prefix_len,
            prefix_len + IF(contains(network, ':'), 0, 96) AS bits
        FROM ({_address_keys_sql(f"SELECT *, split_part(network, '/', 1) AS addr FROM {prefixes}")}))
    WHERE bits <= 128 AND first_key = ip_key"""


def tagged_flows_sql(flows: str) -> str:
    """Build SQL that enriches flows with the ASN, organization and country of both endpoints using range joins."""
    public_addresses = (
        f"SELECT addr FROM ({_address_counts_sql(flows)}) WHERE NOT {_IS_PRIVATE}"
    )

    def longest_prefix_match_sql(prefixes: str) -> str:
        return f"""
        SELECT hosts.addr, networks.* EXCLUDE (addr) FROM hosts JOIN ({_prefix_ranges_sql(prefixes)}) networks
            ON hosts.ip_version || hosts.ip_key
                BETWEEN networks.ip_version || first_key AND networks.ip_version || last_key
        QUALIFY row_number() OVER (PARTITION BY hosts.addr ORDER BY prefix_len DESC) = 1"""

    tag_columns = ", ".join(
        f"coalesce({side}.asn, 0) AS {side}asn, coalesce(lower({side}.org), '') AS {side}asnorg, "
        f"coalesce(lower({side}.iso_code), '') AS {side}country"
        for side in "sd"
    )
    return f"""
    WITH hosts AS MATERIALIZED ({_address_keys_sql(public_addresses)}),
    tags AS MATERIALIZED (
        SELECT addr, asn, org, iso_code
        FROM ({longest_prefix_match_sql("asn_prefixes")}) FULL JOIN ({longest_prefix_match_sql("country_prefixes")}) USING (addr))
    SELECT flow.*, {tag_columns} FROM {flows} flow LEFT JOIN tags s ON s.addr = saddr LEFT JOIN tags d ON d.addr = daddr"""


def _invalid_key_sql(key: str) -> str:
    column = JSON_KEY_TO_COLUMN[key]
    type_expr = f"json_type(record, '{key}')"
    value_expr = f"(record ->> '{key}')"
    is_not_string = f"{type_expr} IS DISTINCT FROM 'VARCHAR'"
    if FLOW_RECORD_FIELDS[column] == "bigint":
        return f"({type_expr} IN ('BIGINT', 'UBIGINT') AND try_cast({value_expr} AS BIGINT) IS NOT NULL) IS NOT true"
    if FLOW_RECORD_FIELDS[column] == "timestamp":
        timestamp_pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([.]\d{1,9})?"
        parsed_timestamp = f"try_strptime({value_expr}[:19], '%Y-%m-%d %H:%M:%S')"
        return f"{is_not_string} OR NOT regexp_full_match({value_expr}, '{timestamp_pattern}') OR {parsed_timestamp} IS NULL"
    if "IPv6" in key:
        return f"{is_not_string} AND (record ->> '{key.replace('IPv6', 'IPv4')}') = ''"
    return is_not_string if "IPv4" in key else "false"


_BAD_KEYS = ", ".join(
    f"IF({_invalid_key_sql(key)}, '{key}', NULL)" for key in JSON_KEY_TO_COLUMN
)
REJECTED_LINES = f"""
WITH lines AS (SELECT *, try_cast(json_line AS JSON) AS document, document -> 'flows' AS record FROM flow_lines),
checked AS (
    SELECT *, IF(json_type(record) = 'OBJECT', list_sort(list_distinct([{_BAD_KEYS}])), []) AS bad_keys FROM lines)
SELECT line_id, sid, file_name,
    CASE WHEN document IS NULL THEN 'bad_json' WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'no_flow'
        WHEN len(bad_keys) > 0 THEN 'bad_field' END AS fault,
    bad_keys
FROM checked WHERE fault IS NOT NULL"""

ADDRESS_SUMMARY = f"""
SELECT addr, ip_version, ip_key, {_IS_PRIVATE} AS is_private, uses
FROM ({_address_keys_sql(_address_counts_sql("flows"))})"""

NESTED_RANGES = f"""
WITH ranges AS MATERIALIZED (
    SELECT dimension, network, ip_version, prefix_len, first_key, last_key,
        (unhex(first_key)::BIT::TEXT)[bits - prefix_len + 1:bits] AS network_bits
    FROM (
        SELECT 'asn' AS dimension, * FROM ({_prefix_ranges_sql("asn_prefixes")})
        UNION ALL BY NAME SELECT 'country' AS dimension, * FROM ({_prefix_ranges_sql("country_prefixes")}))),
parents AS (
    SELECT dimension, inside.network, arg_max(around.network, around.prefix_len) AS parent_network
    FROM (SELECT * REPLACE (left(network_bits, unnest(range(prefix_len))) AS network_bits) FROM ranges) inside
    JOIN ranges around USING (dimension, ip_version, network_bits) GROUP BY ALL)
SELECT * EXCLUDE (network_bits) FROM ranges LEFT JOIN parents USING (dimension, network)"""

ASN_TAGS = (
    f"SELECT flow_id, sasn, sasnorg, dasn, dasnorg FROM ({tagged_flows_sql('flows')})"
)
COUNTRY_TAGS = f"SELECT flow_id, scountry, dcountry FROM ({tagged_flows_sql('flows')})"


def _export_value_sql(key: str) -> str:
    if key == LABEL_KEY:
        return "coalesce(app_label, 0)"
    column = JSON_KEY_TO_COLUMN[key]
    if "Address" in key:
        return f"IF(contains({column}, ':') = {'IPv6' in key}, {column}, '')"
    if "SubProtocol" in key:
        return "IF(applabel = '', 'Unknown', regexp_replace(applabel, '^[^.]*[.]', ''))"
    if column == "applabel":
        return "IF(contains(applabel, '.'), split_part(applabel, '.', 1), 'Unknown')"
    return (
        f"strftime({column} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g')"
        if FLOW_RECORD_FIELDS[column] == "timestamp"
        else column
    )


def _json_line_sql(profile: str) -> str:
    key_value_pairs = ", ".join(
        f"'{key}', {_export_value_sql(key)}" for key in EXPORT_PROFILES[profile]
    )
    return f"json_object('flows', json_object({key_value_pairs}))::TEXT AS json_line"


DEFAULT_PROFILE_LINES = f"SELECT sid, {_json_line_sql('default')} FROM flows"
CACHE_PROFILE_LINES = f"SELECT sid, {_json_line_sql('cache')} FROM flows LEFT JOIN ({LABELS}) USING (flow_id)"

HOURLY_ROUTE_COUNTS = f"""
SELECT route, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS records,
    sum(covered)::BIGINT AS covered FROM (
    SELECT 'flow' AS route, stime AS ts, 1 AS covered FROM flows
    UNION ALL SELECT 'dns', hour_start, hits FROM ({DNS_RUNS})
    UNION ALL SELECT 'tls', hour_start, hits FROM ({HOURLY_CERTIFICATES})
    UNION ALL SELECT 'dpi', ts, count(*) FROM payloads JOIN ({EXTRACTED_VALUES}) USING (flow_id) GROUP BY flow_id, ts)
GROUP BY ALL"""

RETAINED_DATES = f"""
SELECT sid, flow_date, count(*) AS flows_before, count(*) FILTER (kept) AS flows_after,
    sum(IF(kept, sbytes + dbytes, 0))::BIGINT AS bytes_after
FROM (SELECT *, {FLOW_DATE} AS flow_date, flow_date >= DATE '2024-03-08' AS kept FROM flows) GROUP BY ALL"""

DEDUPLICATED_FLOWS = f"""
SELECT flow_id, sid, stime, ingest_ts, count(*) OVER record AS copies, max(ingest_ts) OVER record AS last_ingest_ts
FROM flows WINDOW record AS (PARTITION BY {", ".join(FLOW_RECORD_FIELDS)})
QUALIFY row_number() OVER (record ORDER BY ingest_ts, flow_id) = 1"""

STITCHED_SESSIONS = """
WITH records AS (
    SELECT *, (sid, vlan, proto, saddr, sport, daddr, dport) AS link FROM flows
    QUALIFY row_number() OVER (PARTITION BY link, stime ORDER BY flow_id) = 1),
marked AS (
    SELECT *, lag(reason) OVER in_order = 'active'
        AND stime <= lag(ltime) OVER in_order + INTERVAL 300 SECONDS AS continues
    FROM records WINDOW in_order AS (PARTITION BY link ORDER BY stime)),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true) OVER (PARTITION BY link ORDER BY stime) AS session_no FROM marked)
SELECT arg_min(flow_id, stime) AS flow_id, sid, saddr, daddr, dport, min(stime) AS stime, max(ltime) AS ltime,
    arg_max(reason, stime) AS reason, count(*) AS records, sum(sbytes + dbytes)::BIGINT AS total_bytes,
    sum(spkts + dpkts)::BIGINT AS total_packets
FROM numbered GROUP BY link, session_no, sid, saddr, daddr, dport"""

FEED_HEALTH = f"""
WITH timed AS (
    SELECT *, epoch_us(ingest_ts) - epoch_us(ltime) AS delay,
        coalesce(epoch_us(stime) - epoch_us(lag(stime) OVER (PARTITION BY sid ORDER BY stime)), 0) AS silence
    FROM flows)
SELECT sid, {FLOW_DATE} AS flow_date, count(*) AS flow_count, count(*) FILTER (delay > 600000000) AS late_flows,
    max(delay) AS max_delay_us, max(silence) AS max_silence_us,
    count(*) FILTER (ltime < stime OR sport NOT BETWEEN 0 AND 65535 OR dport NOT BETWEEN 0 AND 65535
        OR sbytes < 0 OR dbytes < 0 OR sdata < 0 OR ddata < 0 OR spkts < 0 OR dpkts < 0) AS implausible
FROM timed GROUP BY ALL"""

DEVICE_INVENTORY = f"""
WITH roles AS (
    SELECT *, saddr AS addr, true AS opened, sbytes AS sent FROM flows
    UNION ALL SELECT *, daddr, false, dbytes FROM flows)
SELECT sid, addr, min(stime) AS first_seen, max(stime) AS last_seen, count(*) FILTER (opened) AS flows_opened,
    count(*) FILTER (NOT opened) AS flows_received, sum(sent)::BIGINT AS bytes_sent,
    first(vlan ORDER BY stime DESC, flow_id DESC) AS last_vlan
FROM roles WHERE {_IS_PRIVATE} GROUP BY ALL"""
