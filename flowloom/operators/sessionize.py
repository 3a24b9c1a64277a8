"""Sessionize packets into bidirectional flows without shuffling a whole conversation to one task.

A *conversation* is all packets with the same sensor, VLAN, protocol and unordered endpoint pair. It is
split into *segments* at idle gaps and on TCP port reuse, i.e. an initial SYN (SYN without ACK)
after a FIN or RST. A segment is split into *periods* by the active timeout, and each period is a flow.

These rules are sequential, but the state carried between packets is small: the start of the current
segment and whether it is closed. Conversations are therefore partitioned into short time *slices*,
and oversized slices are split further. Each slice is aggregated to one summary row, a window over the
summaries computes each slice's initial state, and that state is unioned back in as a seed row that sorts
before the slice's packets.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnull,
    last,
    lit,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from flowloom.functions.arrays import bisect_right
from flowloom.functions.tcp import ACK, FIN, RST, SYN, TCP
from flowloom.functions.times import bucket_index, to_micros
from flowloom.operators.scaling import (
    LookupTable,
    preceding_rows_frame,
    cumulative_frame,
    sum_preceding,
    top_k_per_group,
)

# ``talk`` is a struct of sid, vlan, proto, the lower endpoint ``a`` and the higher endpoint ``b``.
# ``talk_hash`` is included only to make sorting by the key cheap.
CONVERSATION_KEY = ["talk_hash", "talk"]
SLICE_KEY = [*CONVERSATION_KEY, "slice"]
SEGMENT_KEY = [*CONVERSATION_KEY, "segment"]
FLOW_KEY = [*SEGMENT_KEY, "period"]

MAX_SPLIT_POINTS = 999


@dataclass(frozen=True)
class MeterSettings:
    """Flow timeouts and the number of payload bytes retained per direction.

    ``slice`` and ``slice_packets`` never affect results. They set the maximum time range of a conversation
    that one task sorts, and the approximate number of packets per sub-slice when an oversized slice is split.
    """

    idle: timedelta = timedelta(seconds=300)
    active: timedelta = timedelta(seconds=1800)
    payload_bytes: int = 2048
    slice: timedelta = timedelta(seconds=60)
    slice_packets: int = 20_000

    def __post_init__(self) -> None:
        if (
            min(self.idle, self.active, self.slice) <= timedelta(0)
            or self.slice_packets < 1
            or self.payload_bytes < 0
        ):
            raise ValueError(
                "timeouts and slices must be positive, and payload_bytes not negative"
            )


def assign_flows(
    packets: DataFrame, settings: MeterSettings, open_flows: DataFrame | None = None
) -> DataFrame:
    """Assign each packet to a flow, adding the ``FLOW_KEY`` columns, ``slice`` and ``mark``.

    ``mark`` is a struct (at, id, from_b) that serves as the sort key and identifies the sender; ``packet_id``
    may be of any sortable type. A segment is identified by its start time and, if an initial SYN started it,
    that packet's id. ``open_flows`` holds the state of conversations that began before these packets:
    ``segment``, ``last_at`` and ``segment_closed``.
    """
    keyed_packets = _with_balanced_slices(packets, settings)
    summaries = _summarize_slices(keyed_packets)
    if open_flows is not None:
        previous_state = open_flows.selectExpr(
            *CONVERSATION_KEY,
            "segment AS reopened",
            "last_at",
            "segment_closed AS closes",
        )
        summaries = summaries.unionByName(previous_state, allowMissingColumns=True)
    seeded_packets = keyed_packets.unionByName(
        _compute_initial_slice_states(summaries, settings), allowMissingColumns=True
    ).withColumns(
        {"was_closed": _was_closed(), "row_no": row_number().over(_slice_window())}
    )
    segment_start = expr(
        "CASE WHEN mark IS NULL THEN inherited WHEN row_no = 1 THEN struct(mark.at, NULL AS id) "
        "WHEN opens AND was_closed THEN struct(mark.at, mark.id) END"
    )
    return (
        seeded_packets.withColumn(
            "segment",
            last(segment_start, ignorenulls=True).over(
                cumulative_frame(_slice_window())
            ),
        )
        .filter("mark IS NOT NULL")
        .withColumn(
            "period", expr(f"(mark.at - segment.at) DIV {to_micros(settings.active)}")
        )
        .select(
            *FLOW_KEY, "slice", "mark", "flags", "ip_bytes", "data_bytes", "payload"
        )
    )


def _with_balanced_slices(packets: DataFrame, settings: MeterSettings) -> DataFrame:
    """Add slice keys to the packets and split oversized time slices at sampled packets.

    Split points are sampled at random, so a burst is split in proportion to its size, even
    if all its packets share a timestamp. The choice of split points does not affect the resulting flows.
    """
    sampled = with_conversation_key(
        packets.sample(1 / settings.slice_packets, seed=0), settings
    ).select(*SLICE_KEY, "mark")
    split_points = top_k_per_group(
        sampled, SLICE_KEY, [xxhash64("mark")], MAX_SPLIT_POINTS
    )
    splits_by_slice = split_points.groupBy(*SLICE_KEY).agg(
        sort_array(collect_list("mark")).alias("cuts")
    )
    split_lookup = LookupTable.of(splits_by_slice.filter("size(cuts) > 1"))
    keyed_packets = with_conversation_key(packets, settings)
    if not split_lookup.size:
        return keyed_packets
    subslice_index = when(isnull("cuts"), 0).otherwise(
        bisect_right(col("cuts"), col("mark"), MAX_SPLIT_POINTS)
    )
    return split_lookup.join_to(keyed_packets, SLICE_KEY, "left").withColumn(
        "slice", col("slice") * (MAX_SPLIT_POINTS + 1) + subslice_index
    )


def with_conversation_key(packets: DataFrame, settings: MeterSettings) -> DataFrame:
    """Project each packet to its ``SLICE_KEY`` columns, its ``mark`` and the columns needed for flow aggregation."""
    directed_packets = packets.selectExpr(
        "*",
        "saddr > daddr OR (saddr = daddr AND sport > dport) AS from_b",
        f"IF(proto = {TCP}, coalesce(tcp_flags, 0) & 255, 0) AS flags",
    )
    # Cap the slice duration at the idle timeout so that a slice cannot contain an idle gap.
    sliced_packets = directed_packets.withColumn(
        "slice", bucket_index("ts", min(settings.slice, settings.idle))
    )
    keyed_packets = sliced_packets.selectExpr(
        """struct(sid, vlan, proto,
            IF(from_b, daddr, saddr) AS a_addr, IF(from_b, dport, sport) AS a_port,
            IF(from_b, saddr, daddr) AS b_addr, IF(from_b, sport, dport) AS b_port) AS talk""",
        "slice",
        "struct(unix_micros(ts) AS at, packet_id AS id, from_b) AS mark",
        "flags",
        f"(flags & {SYN | ACK}) = {SYN} AS opens",
        "ip_bytes",
        "coalesce(length(payload), 0) AS data_bytes",
        f"substring(payload, 1, {settings.payload_bytes}) AS payload",
    )
    # Whether the current segment is closed after this packet; null if the packet does not change that state.
    closes = expr(
        f"CASE WHEN (flags & {FIN | RST}) != 0 THEN true WHEN opens THEN false END"
    )
    return keyed_packets.withColumns({"closes": closes, "talk_hash": xxhash64("talk")})


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*SLICE_KEY).orderBy("mark")


def _was_closed() -> Column:
    return last("closes", ignorenulls=True).over(preceding_rows_frame(_slice_window()))


def _summarize_slices(keyed_packets: DataFrame) -> DataFrame:
    """Aggregate to one row per slice. An ``undecided`` SYN starts a segment only if the slice's initial state is closed."""
    # Packets that neither open nor close a segment only contribute timestamps, so they aggregate to one row before the shuffle.
    event = expr("IF(closes IS NULL, NULL, struct(mark.at, mark.id)) AS event")
    events = keyed_packets.groupBy(*SLICE_KEY, "opens", "closes", event)
    return (
        events.agg(
            F.min("mark.at").alias("first_at"), F.max("mark.at").alias("last_at")
        )
        .withColumnRenamed("event", "mark")
        .withColumn("was_closed", _was_closed())
        .groupBy(*SLICE_KEY)
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("max_by(closes, mark) AS closes"),
            expr("min(IF(opens AND was_closed IS NULL, mark, NULL)) AS undecided"),
            expr("max(IF(opens AND was_closed, mark, NULL)) AS reopened"),
        )
    )


def _compute_initial_slice_states(
    summaries: DataFrame, settings: MeterSettings
) -> DataFrame:
    """Return the segment's start and closed state for each slice that continues an existing segment."""
    preceding_slices = preceding_rows_frame(
        Window.partitionBy(*CONVERSATION_KEY).orderBy("slice")
    )
    continues_segment = col("first_at") - F.max("last_at").over(
        preceding_slices
    ) <= to_micros(settings.idle)
    closed_after_slice = expr("coalesce(closes, IF(continues, NULL, false))")
    last_segment_start = expr(
        "CASE WHEN reopened IS NOT NULL THEN reopened WHEN NOT continues THEN struct(first_at AS at, NULL AS id) "
        "WHEN enters_closed THEN undecided END"
    )
    return (
        summaries.withColumn("continues", coalesce(continues_segment, lit(False)))
        .withColumn(
            "enters_closed",
            last(closed_after_slice, ignorenulls=True).over(preceding_slices),
        )
        .withColumn(
            "inherited",
            last(last_segment_start, ignorenulls=True).over(preceding_slices),
        )
        .filter("continues")
        .selectExpr(*SLICE_KEY, "inherited", "enters_closed AS closes")
    )


def number_packets(
    packets: DataFrame, settings: MeterSettings = MeterSettings()
) -> DataFrame:
    """Label each packet with its flow's ``first_packet_id``, its ``direction`` (0 if the same as that packet's) and a 1-based ``packet_no``."""
    flow_slice_key = [*FLOW_KEY, "slice"]
    assigned = assign_flows(packets, settings).select(*flow_slice_key, "mark")
    flow_window = Window.partitionBy(*FLOW_KEY).orderBy("slice")
    slice_stats = assigned.groupBy(*flow_slice_key).agg(
        F.min("mark").alias("first"), count("*").alias("packets")
    )
    offsets = slice_stats.select(
        *flow_slice_key,
        first("first").over(cumulative_frame(flow_window)).alias("opening"),
        sum_preceding("packets", flow_window).alias("before"),
    )
    return assigned.join(offsets, flow_slice_key).select(
        expr("mark.id AS packet_id"),
        expr("opening.id AS first_packet_id"),
        expr("int(mark.from_b != opening.from_b) AS direction"),
        (
            col("before")
            + row_number().over(Window.partitionBy(*flow_slice_key).orderBy("mark"))
        ).alias("packet_no"),
    )
