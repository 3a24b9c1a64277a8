"""End-to-end streaming detection: turns packets into scored, enriched flows and maintains the incident table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.times import bucket_index
from flowloom.operators.anomaly import alerts
from flowloom.operators.anomaly.alerts import HOST_KEYS, SLOT_KEYS
from flowloom.operators.classify import with_applabel
from flowloom.operators.meter import truncate_times_to_millis
from flowloom.operators.sessionize import MeterSettings
from flowloom.plans.ingest import FlowLoader
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.tables import materialize, materialize_with_metric
from flowloom.streaming.clock import SensorClocks
from flowloom.streaming.meter import run_meter
from flowloom.streaming.runner import Pace
from flowloom.streaming.state import KeyedState

PEAK_DETAIL_COLUMNS = ("daddr", "dasn", "dcountry")
INCIDENT_SCHEMA = (
    "sid string, saddr string, started timestamp, ended timestamp, alerts bigint, peers bigint, "
    "peak_flow_id bigint, peak_score double, peak_daddr string, peak_dasn bigint, peak_dcountry string"
)
_CONTACT_SCHEMA = (
    "sid string, saddr string, slot bigint, daddr string, started timestamp, ended timestamp, alerts bigint, "
    "peak struct<rank double, flow_id bigint, score double, daddr string, dasn bigint, dcountry string>"
)


def incident_table(spark: SparkSession, folder: str) -> KeyedState:
    """Return the incident table maintained by :func:`start_detection`."""
    return KeyedState(spark, folder, INCIDENT_SCHEMA, HOST_KEYS)


class IncidentTracker:
    """Maintains one up-to-date row per incident from scored flows that may arrive out of order.

    A late alert can extend an incident or merge two. Alerts are therefore kept in state, aggregated by
    time slot and peer, and used to rebuild the incidents that overlap or adjoin a batch's slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_dir: str,
        alert_threshold: float = alerts.ALERT_THRESHOLD,
        gap: timedelta = alerts.INCIDENT_GAP,
    ):
        self._incidents = incident_table(spark, folder)
        self._contacts = KeyedState(spark, state_dir, _CONTACT_SCHEMA, SLOT_KEYS)
        self._alert_score = alert_threshold
        self._gap = gap

    def advance(self, scored_flows: DataFrame, batch_id: BatchId) -> None:
        """Process a batch of flow table rows. A retry applies only the updates that were not yet committed."""
        if self._contacts.includes(batch_id):
            return
        contacts = alerts.aggregate_alert_contacts(
            scored_flows, self._alert_score, self._gap, PEAK_DETAIL_COLUMNS
        )
        new_contacts, contact_count = materialize_with_metric(contacts, count("*"))
        if not contact_count:
            return
        if not self._incidents.includes(batch_id):
            self._regroup(new_contacts, batch_id)
        existing_contacts = self._contacts.fetch(new_contacts)
        self._contacts.update(
            existing_contacts,
            alerts.merge_contacts(existing_contacts.unionByName(new_contacts)),
            batch_id,
        )

    def _regroup(self, new_contacts: DataFrame, batch_id: BatchId) -> None:
        existing_incidents = self._incidents.fetch(new_contacts)
        first_slot, last_slot = (
            bucket_index(column, self._gap) for column in ("started", "ended")
        )
        adjacent_incidents = existing_incidents.withColumn(
            "slot", explode(sequence(first_slot - 1, last_slot + 1))
        ).join(new_contacts, SLOT_KEYS, "left_semi")
        superseded_incidents = materialize(adjacent_incidents.drop("slot").distinct())
        slots = superseded_incidents.select(
            *HOST_KEYS, explode(sequence(first_slot, last_slot)).alias("slot")
        )
        contacts = materialize(
            self._contacts.fetch(slots)
            .join(slots, SLOT_KEYS, "left_semi")
            .unionByName(new_contacts)
        )
        unchanged_incidents = existing_incidents.join(
            superseded_incidents, [*HOST_KEYS, "started"], "left_anti"
        )
        self._incidents.update(
            existing_incidents,
            unchanged_incidents.unionByName(
                alerts.build_incidents(contacts, self._gap)
            ),
            batch_id,
        )


def start_detection(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    models: DataFrame,
    asn_prefixes: DataFrame | None = None,
    country_prefixes: DataFrame | None = None,
    settings: MeterSettings = MeterSettings(),
    classify: bool = False,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Meter, score and enrich packets from ``source``, maintaining ``flows`` and ``incidents`` under ``output``.

    Flows are written in the same format as the ingest job, except that ``flow_id`` is the first packet's ID.
    """
    loader = FlowLoader(
        spark, f"{output}/flows", asn_prefixes, country_prefixes, models
    )
    tracker = IncidentTracker(spark, f"{output}/incidents", f"{checkpoint}/contacts")

    def process_batch(
        flows: DataFrame, clocks: SensorClocks, batch_id: BatchId
    ) -> None:
        labeled_flows = with_applabel(
            truncate_times_to_millis(flows.filter("saddr != '' AND daddr != ''")),
            classify,
        )
        scored_flows = materialize(
            loader.table_rows(labeled_flows, flow_id="first_packet_id")
        )
        append_once(scored_flows, loader.table, batch_id, partition_by=["flow_date"])
        tracker.advance(scored_flows, batch_id)

    return run_meter(spark, source, checkpoint, process_batch, settings, pace=pace)
