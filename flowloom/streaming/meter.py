"""Streaming flow metering: aggregates an unbounded packet stream into flow records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.times import MINUTE, to_micros
from flowloom.operators.classify import with_applabel
from flowloom.operators.meter import (
    FLOW_AGGREGATE_SCHEMA,
    build_flow_records,
    aggregate_flows,
)
from flowloom.operators.scaling import LookupTable
from flowloom.operators.sessionize import (
    CONVERSATION_KEY,
    FLOW_KEY,
    MeterSettings,
    with_conversation_key,
)
from flowloom.schemas import FLOW_RECORD_FIELDS, to_ddl
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.tables import materialize
from flowloom.streaming.clock import SensorClocks, run_batches_with_clocks
from flowloom.streaming.runner import Pace, read_table_stream
from flowloom.streaming.state import KeyedState

LIVE_FLOW_SCHEMA = f"first_packet_id bigint, {to_ddl(FLOW_RECORD_FIELDS)}"

# Allowed lateness: how far out of order a sensor's packets can arrive and still be assigned to their flow.
PACKET_LATENESS = MINUTE


def open_flow_state(spark: SparkSession, checkpoint: str) -> KeyedState:
    """Return the streaming meter's state store, which holds one aggregate row per open flow."""
    return KeyedState(
        spark, f"{checkpoint}/open_flows", FLOW_AGGREGATE_SCHEMA, ["talk"]
    )


def run_meter(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    emit: Callable[[DataFrame, SensorClocks, BatchId], None],
    settings: MeterSettings = MeterSettings(),
    lateness: timedelta = PACKET_LATENESS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Aggregate packets streamed from ``source`` into flows and pass the completed flow records to ``emit``.

    A flow is complete when a newer flow starts in the same conversation, or when its sensor's clock is
    more than the idle timeout plus ``lateness`` past its last packet. A packet that arrives after that
    is not dropped; it starts a new flow. ``emit`` must be idempotent per batch.

    Each micro-batch runs the batch meter over its packets and the open flows they affect. Unlike a
    per-key stateful operator, this keeps processing in the JVM, distributes a skewed conversation
    across tasks, and uses the same flow definition for batch and streaming.
    """
    state = open_flow_state(spark, checkpoint)
    expires_at = col("last_at") + to_micros(settings.idle + lateness)

    def process_batch(
        packets: DataFrame, clocks: SensorClocks, batch_id: BatchId
    ) -> None:
        def filter_newly_expired(state_df: DataFrame) -> DataFrame:
            return clocks.just_passed(
                state_df.select("*", "talk.sid"), "last_at", settings.idle + lateness
            )

        if state.includes(batch_id):
            return
        prior_state = state.fetch(
            with_conversation_key(packets, settings), filter_newly_expired
        )
        flows = materialize(aggregate_flows(packets, settings, prior_state))
        latest_flows = flows.groupBy(*CONVERSATION_KEY).agg(
            F.max(struct("segment", "period", "last_at")).alias("flow")
        )
        active_flows = clocks.attach(
            latest_flows.select(*CONVERSATION_KEY, "flow.*", "talk.sid")
        ).filter(~clocks.has_passed(expires_at))
        active_keys = LookupTable.of(active_flows.select(*FLOW_KEY))
        emit(
            build_flow_records(active_keys.join_to(flows, FLOW_KEY, "left_anti")),
            clocks,
            batch_id,
        )
        state.update(
            prior_state,
            active_keys.join_to(flows, FLOW_KEY, "left_semi").select(
                *prior_state.columns
            ),
            batch_id,
        )

    return run_batches_with_clocks(
        read_table_stream(spark, source, "packets"),
        checkpoint,
        pace,
        settings.idle,
        process_batch,
    )


def start_meter(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    settings: MeterSettings = MeterSettings(),
    lateness: timedelta = PACKET_LATENESS,
    classify: bool = False,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Meter packets from ``source`` and append each completed flow to ``output``; see :func:`run_meter`."""

    def append_flows(flows: DataFrame, clocks: SensorClocks, batch_id: BatchId) -> None:
        append_once(
            with_applabel(flows, classify).select(
                "first_packet_id", *FLOW_RECORD_FIELDS
            ),
            output,
            batch_id,
        )

    return run_meter(spark, source, checkpoint, append_flows, settings, lateness, pace)
