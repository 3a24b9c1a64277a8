"""Flow metering queries that aggregate packets into flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from flowloom.operators.classify import classify_flows
from flowloom.operators.meter import (
    extract_flow_payloads,
    build_flow_records,
    meter_packets,
    aggregate_flows,
)
from flowloom.operators.sessionize import number_packets
from flowloom.plans.export import export_flows
from flowloom.plans.ingest import ingest_files
from flowloom.queries.inspection import stored_inspector
from flowloom.schemas import ENDPOINT_TAG_FIELDS, FLOW_RECORD_FIELDS
from flowloom.sources.spool import spool_pattern
from flowloom.sources.storage import create_scratch_dir
from flowloom.sources.tables import load_table, read_flow_table, save_table

FLOW_START_COLUMNS = [
    "first_packet_id",
    "sid",
    "stime",
    "proto",
    "saddr",
    "sport",
    "daddr",
    "dport",
]


def sessionize_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each packet a flow, a direction and a position within the flow."""
    return number_packets(load_table(spark, data_dir, "packets"))


def meter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bidirectional flow records with endpoints, timestamps, counters, mean inter-arrival times and end reason."""
    return meter_packets(load_table(spark, data_dir, "packets")).select(
        *"first_packet_id sid stime ltime vlan proto saddr sport daddr dport".split(),
        *"spkts dpkts sbytes dbytes sdata ddata siat diat reason".split(),
    )


def flow_flags_and_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flow's initial and subsequent TCP flags per side, and the directions of its first eight payload packets."""
    flows = build_flow_records(aggregate_flows(load_table(spark, data_dir, "packets")))
    return flows.select("first_packet_id", "sitcp", "sutcp", "ditcp", "dutcp", "spd")


def assemble_flow_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the first 2048 payload bytes in each direction of every flow."""
    flows = extract_flow_payloads(load_table(spark, data_dir, "packets"))
    return flows.select("first_packet_id", "spayload", "dpayload", "s_cut", "d_cut")


def inspect_packet_flows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate packets into flows, label them by payload, and write them with their extracted field values."""
    inspected = stored_inspector(spark, data_dir).inspect(
        extract_flow_payloads(load_table(spark, data_dir, "packets"))
    )
    extracted_values = expr(
        "transform(extracted, entry -> struct(entry.elem_name, entry.field_value))"
    )
    records = inspected.select(
        *FLOW_START_COLUMNS, "app_label", extracted_values.alias("extracted")
    )
    return save_table(records, output or create_scratch_dir(spark, "inspected_flows"))


def classify_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packets into flows and classify each flow's application protocol and service."""
    flows = classify_flows(
        extract_flow_payloads(load_table(spark, data_dir, "packets"))
    )
    return flows.select(
        *FLOW_START_COLUMNS,
        "l7_protocol",
        "l7_sub_protocol",
        "host_name",
        "evidence",
        "applabel",
    )


def packets_to_flow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default pipeline end to end: meter packets, classify flows, export to a spool and ingest it."""
    scratch_dir = create_scratch_dir(spark, "chain")
    spool_dir = f"{scratch_dir}/spool"
    table_path = f"{scratch_dir}/flows"
    export_flows(
        classify_flows(meter_packets(load_table(spark, data_dir, "packets"))), spool_dir
    )
    prefix_tables = {
        name: load_table(spark, data_dir, name)
        for name in ("asn_prefixes", "country_prefixes")
    }
    ingest_files(spark, spool_pattern(spool_dir), table_path, **prefix_tables)
    return read_flow_table(spark, table_path).select(
        *FLOW_RECORD_FIELDS, *ENDPOINT_TAG_FIELDS, "flow_date"
    )
