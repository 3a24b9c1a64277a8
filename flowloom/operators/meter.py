"""Build bidirectional flow records from packets.

Each record is derived from a *flow aggregate*: per-direction totals that can be merged in packet order.
Each packet starts as a partial aggregate. These are merged within each time slice, then across the
slices of a flow. A streaming meter merges the aggregates of open flows in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, unix_micros, when

from flowloom.functions.entropy import byte_entropy
from flowloom.functions.tcp import FIN, RST, format_tcp_flags
from flowloom.functions.times import MILLISECOND, bucket_start, to_micros
from flowloom.operators.scaling import LookupTable, sum_preceding
from flowloom.operators.sessionize import (
    FLOW_KEY,
    SEGMENT_KEY,
    MeterSettings,
    assign_flows,
)
from flowloom.schemas import to_ddl

# Maximum number of payload-carrying packets whose direction is recorded in ``spd``.
MAX_TRACKED_DIRECTIONS = 8

_CONVERSATION_TYPE = "struct<sid string, vlan bigint, proto bigint, a_addr string, a_port bigint, b_addr string, b_port bigint>"
_PER_DIRECTION_FIELDS = {
    "pkts": "bigint",
    "bytes": "bigint",
    "data": "bigint",
    "first_at": "bigint",
    "last_at": "bigint",
    "first_flags": "int",
    "later_flags": "int",
    "payload": "binary",
}

# Schema of a flow aggregate. ``turns`` counts payload-carrying packets, and bit n of ``turns_of_b``
# is set if side b sent the n-th one.
FLOW_AGGREGATE_SCHEMA = to_ddl(
    {
        "talk_hash": "bigint",
        "talk": _CONVERSATION_TYPE,
        "segment": "struct<at bigint, id bigint>",
        "segment_closed": "boolean",
        "closed": "boolean",
        "period": "bigint",
        "first": "struct<at bigint, id bigint, from_b boolean>",
        "last_at": "bigint",
        "turns": "bigint",
        "turns_of_b": "int",
        **{
            f"{side}_{name}": data_type
            for side in "ab"
            for name, data_type in _PER_DIRECTION_FIELDS.items()
        },
    }
)


def meter_packets(
    packets: DataFrame, settings: MeterSettings = MeterSettings()
) -> DataFrame:
    """Return one complete record per flow in a finished capture; see :func:`build_flow_records`.

    A flow that neither closed nor hit the active timeout gets end reason ``idle`` if its sensor kept
    capturing for longer than the idle timeout, and ``eof`` (end of capture) otherwise.
    """
    capture_ends = LookupTable.of(
        packets.groupBy("sid").agg(F.max(unix_micros("ts")).alias("capture_end"))
    )
    aggregates = capture_ends.join_to(
        aggregate_flows(packets, settings).select("*", "talk.sid"), ["sid"], "left"
    ).drop("sid")
    return build_flow_records(
        aggregates,
        cut_short=col("capture_end") - col("last_at") <= to_micros(settings.idle),
    )


def extract_flow_payloads(
    packets: DataFrame, settings: MeterSettings = MeterSettings()
) -> DataFrame:
    """Return each flow's start time, endpoints and leading payload bytes; ``s_cut`` and ``d_cut`` flag truncation."""
    return build_flow_records(aggregate_flows(packets, settings)).selectExpr(
        *"first_packet_id sid stime proto saddr sport daddr dport spayload dpayload".split(),
        f"sdata > {settings.payload_bytes} AS s_cut",
        f"ddata > {settings.payload_bytes} AS d_cut",
    )


def aggregate_flows(
    packets: DataFrame,
    settings: MeterSettings = MeterSettings(),
    open_flows: DataFrame | None = None,
) -> DataFrame:
    """Return one aggregate per flow. ``open_flows`` holds rows from an earlier result that these packets may continue."""
    packet_aggregates = _to_partial_aggregates(
        assign_flows(packets, settings, open_flows)
    )
    partials = _merge_aggregates(
        packet_aggregates, [*FLOW_KEY, "slice"], settings
    ).drop("slice")
    if open_flows is not None:
        partials = partials.unionByName(open_flows.select(*partials.columns))
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    return _merge_aggregates(
        partials.repartition(*SEGMENT_KEY), FLOW_KEY, settings
    ).withColumns(
        {
            "last_at": greatest("a_last_at", "b_last_at"),
            "continued": col("period") < F.max("period").over(segment_window),
            "segment_closed": F.max("closed").over(segment_window),
        }
    )


def _to_partial_aggregates(assigned_packets: DataFrame) -> DataFrame:
    def build_side_exprs(side: str, is_sender: str) -> list[str]:
        return [
            f"IF({is_sender}, 1L, 0L) AS {side}_pkts",
            f"IF({is_sender}, ip_bytes, 0L) AS {side}_bytes",
            f"IF({is_sender}, data_bytes, 0L) AS {side}_data",
            f"IF({is_sender}, mark.at, NULL) AS {side}_first_at",
            f"IF({is_sender}, mark.at, NULL) AS {side}_last_at",
            f"IF({is_sender}, flags, 0) AS {side}_first_flags",
            f"0 AS {side}_later_flags",
            f"IF({is_sender}, payload, NULL) AS {side}_payload",
        ]

    return assigned_packets.selectExpr(
        *FLOW_KEY,
        "slice",
        "mark AS first",
        f"(flags & {FIN | RST}) != 0 AS closed",
        "IF(data_bytes > 0, 1L, 0L) AS turns",
        "IF(data_bytes > 0 AND mark.from_b, 1, 0) AS turns_of_b",
        *build_side_exprs("a", "NOT mark.from_b"),
        *build_side_exprs("b", "mark.from_b"),
    )


def _merge_aggregates(
    aggregates: DataFrame, keys: list[str], settings: MeterSettings
) -> DataFrame:
    """Merge partial aggregates per key in packet order. Payload beyond the limit is dropped before aggregation."""
    window = Window.partitionBy(*keys).orderBy("first")
    count_cols = ["turns", "a_pkts", "b_pkts", "a_data", "b_data"]
    with_offsets = aggregates.withColumns(
        {f"{name}_before": sum_preceding(name, window) for name in count_cols}
    )

    def build_side_exprs(side: str) -> list[str]:
        remaining_bytes = f"({settings.payload_bytes} - {side}_data_before)"
        truncated_payload = f"IF({side}_data > 0 AND {remaining_bytes} > 0, substring({side}_payload, 1, int({remaining_bytes})), NULL)"
        is_first = f"{side}_pkts_before = 0"
        return [
            f"sum({side}_pkts) AS {side}_pkts",
            f"sum({side}_bytes) AS {side}_bytes",
            f"sum({side}_data) AS {side}_data",
            f"min({side}_first_at) AS {side}_first_at",
            f"max({side}_last_at) AS {side}_last_at",
            f"bit_or(IF({is_first}, {side}_first_flags, 0)) AS {side}_first_flags",
            f"bit_or(IF({is_first}, 0, {side}_first_flags) | {side}_later_flags) AS {side}_later_flags",
            f"listagg({truncated_payload}) WITHIN GROUP (ORDER BY {side}_data_before) AS {side}_payload",
        ]

    agg_exprs = [
        "min(first) AS first",
        "max(closed) AS closed",
        "sum(turns) AS turns",
        f"bit_or(IF(turns_before < {MAX_TRACKED_DIRECTIONS}, shiftleft(turns_of_b, int(turns_before)) & 255, 0)) AS turns_of_b",
        *build_side_exprs("a"),
        *build_side_exprs("b"),
    ]
    return with_offsets.groupBy(*keys).agg(*map(expr, agg_exprs))


def build_flow_records(
    aggregates: DataFrame, cut_short: Column | bool = False
) -> DataFrame:
    """Convert flow aggregates to flow records, including ``first_packet_id``, ``spayload`` and ``dpayload``.

    The first packet's sender is the source. ``reason`` is ``close`` after a FIN or RST, ``active`` if
    the segment continues in a later flow, ``eof`` if ``cut_short``, and ``idle`` otherwise. Columns that
    the caller does not select are pruned, so payloads are shuffled only when needed.
    """
    oriented = aggregates.select("*", "talk.*").selectExpr(
        "*",
        *[
            f"IF(first.from_b, b_{name}, a_{name}) AS s{name}"
            for name in ("addr", "port", *_PER_DIRECTION_FIELDS)
        ],
        *[
            f"IF(first.from_b, a_{name}, b_{name}) AS d{name}"
            for name in ("addr", "port", *_PER_DIRECTION_FIELDS)
        ],
        f"IF(first.from_b, ~turns_of_b & (shiftleft(1, int(least(turns, {MAX_TRACKED_DIRECTIONS}))) - 1), turns_of_b) AS replies",
    )
    timeout_reason = (
        when(col("continued"), "active").when(lit(cut_short), "eof").otherwise("idle")
    )
    reason = when(col("closed"), "close").otherwise(timeout_reason)
    return oriented.select(
        expr("first.id AS first_packet_id"),
        "sid",
        expr("timestamp_micros(first.at) AS stime"),
        expr("timestamp_micros(last_at) AS ltime"),
        *"vlan proto saddr sport daddr dport".split(),
        *[
            format_tcp_flags(col(f"{side}later_flags")).alias(f"{side}utcp")
            for side in "sd"
        ],
        *[
            format_tcp_flags(col(f"{side}first_flags")).alias(f"{side}itcp")
            for side in "sd"
        ],
        *"sdata ddata sbytes dbytes spkts dpkts".split(),
        *[byte_entropy(f"{side}payload").alias(f"{side}entropy") for side in "sd"],
        *[_mean_interarrival_millis(side).alias(f"{side}iat") for side in "sd"],
        expr("format_string('%02x', replies) AS spd"),
        reason.alias("reason"),
        *[expr(f"coalesce({side}payload, X'') AS {side}payload") for side in "sd"],
    )


def truncate_times_to_millis(flows: DataFrame) -> DataFrame:
    """Truncate flow timestamps to milliseconds to match the export format."""
    return flows.withColumns(
        {name: bucket_start(name, MILLISECOND) for name in ("stime", "ltime")}
    )


def _mean_interarrival_millis(side: str) -> Column:
    return expr(
        f"IF({side}pkts > 1, ({side}last_at - {side}first_at) DIV (1000 * ({side}pkts - 1)), 0)"
    )
