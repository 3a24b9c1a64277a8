"""DuckDB SQL for the inspection queries, evaluating every rule against every payload."""

from __future__ import annotations

from flowloom.operators.protocols import text


def _payload_sides_sql(payloads: str) -> str:
    return f"""
    SELECT * EXCLUDE (bytes),
        array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(bytes), '..')], '') AS side
    FROM (
        SELECT flow_id, proto, sport, dport, unnest([0, 1]) AS direction, unnest([spayload, dpayload]) AS bytes
        FROM {payloads})
    WHERE octet_length(bytes) > 0 AND proto IN (6, 17)"""


def labels_sql(payloads: str) -> str:
    """Build SQL that labels each row of a relation with the ``payloads`` schema."""
    return f"""
    WITH winners AS (
        SELECT flow_id, app_label, rule_name, rule_no, CASE
            WHEN rule_kind = 'signature' THEN 1
            WHEN app_label = dport OR list_contains(ports, dport) THEN 2
            WHEN app_label = sport OR list_contains(ports, sport) THEN 3
            ELSE 4 END AS step
        FROM ({_payload_sides_sql(payloads)}) sides JOIN label_rules rules ON regexp_matches(side, regex)
        WHERE is_active IS NOT false
            AND (rule_kind = 'signature' OR rule_kind = 'regex' AND coalesce(rules.proto, 0) IN (0, sides.proto))
        QUALIFY row_number() OVER (PARTITION BY flow_id ORDER BY step, rule_no) = 1)
    SELECT flow_id, coalesce(app_label, 0) AS app_label, rule_name, rule_no,
        coalesce(['signature', 'port', 'port', 'scan'][step], 'none') AS stage
    FROM {payloads} LEFT JOIN winners USING (flow_id)"""


def extracted_values_sql(
    payloads: str, rule_filter: str = "is_active IS NOT false"
) -> str:
    """Build SQL that extracts values from a relation with the ``payloads`` schema, using the field rules matching ``rule_filter``."""
    return f"""
    WITH searches AS (
        SELECT flow_id, app_label, rules.rule_no, elem_name, option_group, is_string, direction,
            regexp_extract_all(side, regex, regexp_matches(regex, '(^|[^\\\\])[(][^?]')::INT) AS found
        FROM ({labels_sql(payloads)}) JOIN ({_payload_sides_sql(payloads)}) USING (flow_id) JOIN field_rules rules USING (app_label)
        WHERE {rule_filter}),
    matches AS (SELECT *, left(unnest(found), 200) AS value, generate_subscripts(found, 1) AS match_no FROM searches)
    SELECT flow_id, (row_number() OVER in_order)::INT AS pos, app_label, option_group, elem_name, direction,
        IF(is_string, value, array_to_string([printf('%02x', ord(value[n])) FOR n IN range(1, length(value) + 1)], ''))
            AS field_value
    FROM matches WHERE value != ''
    WINDOW in_order AS (PARTITION BY flow_id ORDER BY rule_no, direction, match_no)
    QUALIFY sum(length(value)) OVER in_order <= 1000"""


def _aggregate_per_flow_sql(app_label: int, aggregations: str) -> str:
    return f"""
    SELECT flow_id, {aggregations}
    FROM ({LABELS}) labels LEFT JOIN ({EXTRACTED_VALUES}) USING (flow_id)
    WHERE labels.app_label = {app_label} GROUP BY flow_id"""


def _element_values_sql(element_name: str, column: str = "field_value") -> str:
    return f"coalesce(list({column} ORDER BY pos) FILTER (elem_name = '{element_name}'), [])"


def _protocol_records_sql(template: text.ProtocolTemplate) -> str:
    return _aggregate_per_flow_sql(
        template.app_label,
        ", ".join(
            f"{_element_values_sql(name)} AS {name}" for name in template.elements
        ),
    )


def entropy_sql(payload_expr: str) -> str:
    """Build SQL for the byte entropy of a binary expression, scaled to 0-255."""
    return f"least(255, floor(32 * coalesce(list_entropy(regexp_extract_all(hex({payload_expr}), '..')), 0) + 1e-9))::BIGINT"


ENTROPIES = f"SELECT flow_id, {entropy_sql('spayload')} AS sentropy, {entropy_sql('dpayload')} AS dentropy FROM payloads"

LABELS = f"SELECT * EXCLUDE (rule_no) FROM ({labels_sql('payloads')})"

SIGNATURE_HITS = f"""
SELECT flow_id, rule_no, direction, app_label,
    length(regexp_split_to_array(side, regex)[1])::INT AS first_offset,
    len(regexp_extract_all(side, regex))::INT AS match_count,
    rule_no = min(rule_no) OVER (PARTITION BY flow_id) AS decides
FROM ({_payload_sides_sql("payloads")}) JOIN label_rules ON regexp_matches(side, regex)
WHERE rule_kind = 'signature' AND is_active IS NOT false"""

EXTRACTED_VALUES = (
    f"SELECT * EXCLUDE (option_group) FROM ({extracted_values_sql('payloads')})"
)

_IS_OPTIONAL = "option_group IN ('mobile', 'extra')"
OPTIONAL_HTTP_VALUES = f"""
SELECT * EXCLUDE (app_label) FROM ({extracted_values_sql("payloads", "is_active IS NOT false OR " + _IS_OPTIONAL)})
WHERE app_label = 80 AND {_IS_OPTIONAL}"""

HTTP_RECORDS = _protocol_records_sql(text.HTTP)
FTP_RECORDS = _protocol_records_sql(text.FTP)
IMAP_RECORDS = _protocol_records_sql(text.IMAP)
RTSP_RECORDS = _protocol_records_sql(text.RTSP)
SIP_RECORDS = _protocol_records_sql(text.SIP)
NNTP_RECORDS = _protocol_records_sql(text.NNTP)
POP3_RECORDS = _protocol_records_sql(text.POP3)

SMTP_SESSIONS = _aggregate_per_flow_sql(
    25,
    f"""({_element_values_sql("smtp_hello")})[1] AS smtp_hello, len({_element_values_sql("smtp_starttls")}) > 0 AS smtp_starttls,
    {_element_values_sql("smtp_response")} AS smtp_response""",
)

IRC_LINES = f"""
SELECT flow_id, pos, direction, field_value AS message, split_part(field_value, ' ', 1) AS verb,
    regexp_full_match(verb, '[0-9][0-9][0-9]') AS is_reply
FROM ({EXTRACTED_VALUES}) WHERE app_label = 194 AND elem_name = 'irc_message'"""

_TFTP_VALUES = _aggregate_per_flow_sql(
    69,
    f"""({_element_values_sql("tftp_filename")})[1] AS tftp_filename, ({_element_values_sql("tftp_mode")})[1] AS tftp_mode,
    ({_element_values_sql("tftp_filename", "direction")})[1] AS direction""",
)
TFTP_REQUESTS = f"""
SELECT flow_id, CASE ord(side[2]) WHEN 1 THEN 'read' WHEN 2 THEN 'write' END AS request_kind, tftp_filename, tftp_mode
FROM ({_TFTP_VALUES}) LEFT JOIN ({_payload_sides_sql("payloads")}) USING (flow_id, direction)"""

CREDENTIAL_EXPOSURE = f"""
WITH exposed AS (
    SELECT DISTINCT flow_id, app_label FROM ({EXTRACTED_VALUES})
    WHERE elem_name IN ('http_authorization', 'ftp_password', 'imap_login')
        OR elem_name = 'pop_command' AND field_value ILIKE 'pass %')
SELECT coalesce(sid, '') AS sid, coalesce(daddr, '') AS daddr, app_label, count(*) AS exposed_flows,
    count(DISTINCT saddr) FILTER (saddr != '') AS client_count, max(ts) AS last_seen
FROM exposed JOIN payloads USING (flow_id) LEFT JOIN flows USING (flow_id) GROUP BY ALL"""

OFF_PORT_SERVICES = f"""
WITH owners AS (
    SELECT rule_no, rule_name, list_append(coalesce(ports, []), app_label) AS owned FROM label_rules
    WHERE rule_kind = 'regex' AND is_active IS NOT false),
used AS (
    SELECT payloads.*, app_label, owned, count(*) OVER (PARTITION BY app_label) AS label_flows
    FROM payloads JOIN ({labels_sql("payloads")}) USING (flow_id) JOIN owners USING (rule_no))
SELECT app_label, proto, dport, count(*) AS flow_count, count(*) / any_value(label_flows) AS label_share,
    (SELECT arg_min(rule_name, rule_no) FROM owners WHERE list_contains(owners.owned, dport)) AS port_owner,
    min(ts) AS first_seen, max(ts) AS last_seen
FROM used WHERE NOT list_contains(owned, sport) AND NOT list_contains(owned, dport)
GROUP BY app_label, proto, dport"""
