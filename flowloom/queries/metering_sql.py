"""DuckDB SQL for the metering queries, sorting each conversation in a single window partition."""

from __future__ import annotations

from flowloom.queries.inspection_sql import labels_sql, extracted_values_sql

# A SYN without ACK indicates port reuse if a FIN or RST was seen since the previous such SYN or idle timeout.
_ASSIGNED_PACKETS = """
WITH keyed AS (
    SELECT *, (sid, vlan, proto, list_sort([(saddr, sport), (daddr, dport)])) AS conversation,
        IF(proto = 6, coalesce(tcp_flags, 0), 0) AS flags, flags & 18 = 2 AS opens, flags & 5 != 0 AS closes,
        coalesce(octet_length(payload), 0) AS data
    FROM packets),
gaps AS (
    SELECT *, row_number() OVER in_order AS n,
        coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER in_order) > 300000000, true) AS after_gap
    FROM keyed WINDOW in_order AS (PARTITION BY conversation ORDER BY ts, packet_id)),
starts AS (
    SELECT *, after_gap OR opens
        AND max(n) FILTER (closes) OVER earlier >= max(n) FILTER (opens OR after_gap) OVER earlier AS starts_segment
    FROM gaps WINDOW earlier AS (PARTITION BY conversation ORDER BY n
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
segments AS (
    SELECT *, max(n) FILTER (starts_segment) OVER so_far AS segment,
        (epoch_us(ts) - epoch_us(max(ts) FILTER (starts_segment) OVER so_far)) // 1800000000 AS period
    FROM starts WINDOW so_far AS (PARTITION BY conversation ORDER BY n))
SELECT *, first(packet_id) OVER flow AS first_packet_id,
    ((saddr, sport) != first((saddr, sport)) OVER flow)::INT AS direction, row_number() OVER flow AS packet_no,
    period < max(period) OVER (PARTITION BY conversation, segment) AS continued,
    max(ts) OVER (PARTITION BY sid) AS capture_end
FROM segments WINDOW flow AS (PARTITION BY conversation, segment, period ORDER BY n)"""


def _aggregate_per_flow_sql(*aggregations: str) -> str:
    return f"SELECT first_packet_id, {', '.join(aggregations)} FROM ({_ASSIGNED_PACKETS}) GROUP BY first_packet_id"


def _directional_columns_sql(suffix: str, expr_template: str) -> str:
    """Build source and destination columns, replacing SENT in ``expr_template`` with each direction's predicate."""
    return ", ".join(
        f"{expr_template.replace('SENT', f'direction = {direction}')} AS {side}{suffix}"
        for direction, side in enumerate("sd")
    )


def _tcp_flag_letters_sql(flags: str) -> str:
    letter_exprs = (
        f"IF({flags} & {1 << bit} != 0, '{letter}', '')"
        for bit, letter in enumerate("FSRPAUEC")
    )
    return f"concat({', '.join(letter_exprs)})"


PACKET_NUMBERS = f"SELECT packet_id, first_packet_id, direction, packet_no FROM ({_ASSIGNED_PACKETS})"

FLOW_COUNTERS = _aggregate_per_flow_sql(
    "any_value(sid) AS sid, min(ts) AS stime, max(ts) AS ltime",
    *[
        f"arg_min({name}, packet_no) AS {name}"
        for name in "vlan proto saddr sport daddr dport".split()
    ],
    _directional_columns_sql("pkts", "count(*) FILTER (SENT)"),
    _directional_columns_sql("bytes", "sum(IF(SENT, ip_bytes, 0))::BIGINT"),
    _directional_columns_sql("data", "sum(IF(SENT, data, 0))::BIGINT"),
    _directional_columns_sql(
        "iat",
        """coalesce((epoch_us(max(ts) FILTER (SENT)) - epoch_us(min(ts) FILTER (SENT)))
            // nullif(count(*) FILTER (SENT) - 1, 0) // 1000, 0)""",
    ),
    """CASE WHEN bool_or(closes) THEN 'close' WHEN bool_or(continued) THEN 'active'
        WHEN epoch_us(max(capture_end)) - epoch_us(max(ts)) > 300000000 THEN 'idle' ELSE 'eof' END AS reason""",
)

_FLAGS = _aggregate_per_flow_sql(
    _directional_columns_sql(
        "itcp", _tcp_flag_letters_sql("arg_min(flags, packet_no) FILTER (SENT)")
    ),
    _directional_columns_sql(
        "utcp",
        _tcp_flag_letters_sql(
            "list_bit_or((list(flags ORDER BY packet_no) FILTER (SENT))[2:])"
        ),
    ),
    """printf('%02x', coalesce(list_sum(list_transform((list(direction ORDER BY packet_no) FILTER (data > 0))[:8],
        lambda bit, place: bit << (place - 1)))::INT, 0)) AS spd""",
)
FLOW_FLAGS = f"SELECT first_packet_id, sitcp, sutcp, ditcp, dutcp, spd FROM ({_FLAGS})"

FLOW_PAYLOADS = _aggregate_per_flow_sql(
    _directional_columns_sql(
        "payload",
        "unhex(coalesce(string_agg(hex(payload), '' ORDER BY packet_no) FILTER (SENT), '')[:4096])",
    ),
    _directional_columns_sql("_cut", "sum(IF(SENT, data, 0)) > 2048"),
)

INSPECTED_FLOWS = f"""
WITH metered AS MATERIALIZED (
    SELECT *, first_packet_id AS flow_id FROM ({FLOW_COUNTERS}) JOIN ({FLOW_PAYLOADS}) USING (first_packet_id)),
found AS (
    SELECT flow_id, list(struct_pack(elem_name, field_value) ORDER BY pos) AS extracted
    FROM ({extracted_values_sql("metered")}) GROUP BY flow_id)
SELECT first_packet_id, sid, stime, proto, saddr, sport, daddr, dport, app_label, coalesce(extracted, []) AS extracted
FROM metered JOIN ({labels_sql("metered")}) USING (flow_id) LEFT JOIN found USING (flow_id)"""
