"""Queries that validate, enrich, export and maintain flow records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from flowloom.functions.flows import flow_bytes
from flowloom.operators import upkeep
from flowloom.operators.enrich import EndpointEnricher
from flowloom.operators.flow_json import parse_flow_lines, get_rejected_lines
from flowloom.operators.prefixes import summarize_addresses
from flowloom.plans import maintenance
from flowloom.plans.export import export_flows, route_records, summarize_routes
from flowloom.plans.ingest import quarantine_rejects
from flowloom.plans.histories import update_device_inventory
from flowloom.queries.inspection import stored_inspector, stored_label_rules
from flowloom.sources.spool import read_spool
from flowloom.sources.storage import Storage, escape_glob, create_scratch_dir
from flowloom.sources.tables import load_table, materialize
from flowloom.streaming.runner import Pace
from flowloom.streaming.spooling import start_export


def validate_flow_lines(
    spark: SparkSession, data_dir: str, on_error: str = "quarantine"
) -> DataFrame:
    """Quarantine invalid spool lines and return them with their rejection reasons."""
    parsed = parse_flow_lines(load_table(spark, data_dir, "flow_lines", spread=True))
    quarantine_dir = create_scratch_dir(spark, "quarantine")
    quarantine_rejects(parsed, quarantine_dir, on_error=on_error)
    quarantined = spark.read.schema(get_rejected_lines(parsed).schema).parquet(
        escape_glob(quarantine_dir)
    )
    return quarantined.select("line_id", "sid", "file_name", "fault", "bad_keys")


def parse_ip_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct flow address with its sort key and whether it is private (excluded from lookups)."""
    return summarize_addresses(load_table(spark, data_dir, "flows"))


def load_prefix_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the ASN and country prefixes, save them as address ranges, and return each with its parent network."""
    scratch_dir = create_scratch_dir(spark, "prefix_ranges")

    def publish_dimension(dimension: str) -> DataFrame:
        prefixes = load_table(spark, data_dir, f"{dimension}_prefixes", spread=True)
        return maintenance.publish_prefix_ranges(
            prefixes, f"{scratch_dir}/{dimension}"
        ).select(
            lit(dimension).alias("dimension"),
            *"network ip_version prefix_len first_key last_key parent_network".split(),
        )

    return publish_dimension("asn").unionByName(publish_dimension("country"))


def enrich_asn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the ASN and organization of each flow's source and destination."""
    enricher = EndpointEnricher(
        asn_prefixes=load_table(spark, data_dir, "asn_prefixes")
    )
    flows = load_table(spark, data_dir, "flows", spread=True)
    return enricher.tag(flows).select("flow_id", "sasn", "sasnorg", "dasn", "dasnorg")


def enrich_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the country of each flow's source and destination."""
    enricher = EndpointEnricher(
        country_prefixes=load_table(spark, data_dir, "country_prefixes")
    )
    return enricher.tag(load_table(spark, data_dir, "flows", spread=True)).select(
        "flow_id", "scountry", "dcountry"
    )


def export_flow_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming export until all available flows are processed, then read the spool back."""
    scratch_dir = create_scratch_dir(spark, "export")
    # Use a glob: a streaming source must be a directory or glob, and the table may be a single file.
    source_glob = f"{data_dir}/{{flows.parquet}}"
    start_export(
        spark,
        source_glob,
        f"{scratch_dir}/spool",
        f"{scratch_dir}/checkpoint",
        pace=Pace(interval=None),
    ).awaitTermination()
    return read_spool(spark, escape_glob(f"{scratch_dir}/spool")).select(
        "sid", "json_line"
    )


def export_cache_flow_json(
    spark: SparkSession, data_dir: str, profile: str = "cache"
) -> DataFrame:
    """Export flows with their rule-based payload labels, then read the spool back."""
    spool_dir = create_scratch_dir(spark, "spool")
    flows, payloads = (
        load_table(spark, data_dir, name, spread=True) for name in ("flows", "payloads")
    )
    export_flows(
        flows, spool_dir, profile, payloads, stored_label_rules(spark, data_dir)
    )
    return read_spool(spark, escape_glob(spool_dir)).select("sid", "json_line")


def route_cache_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cache-mode outputs and return hourly record counts for each."""
    output_dir = create_scratch_dir(spark, "routes")
    flows, payloads = (
        load_table(spark, data_dir, name, spread=True) for name in ("flows", "payloads")
    )
    dns_answers, certificates = (
        load_table(spark, data_dir, name)
        for name in ("dns_sightings", "cert_sightings")
    )
    route_records(
        flows,
        payloads,
        dns_answers,
        certificates,
        stored_inspector(spark, data_dir),
        output_dir,
        batch="all",
    )
    return summarize_routes(spark, output_dir)


def retain_flows(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 3, 14), days: int = 7
) -> DataFrame:
    """Write flows to a scratch table, expire and compact its partitions, and compare counts before and after."""
    storage = Storage(spark)
    table_path = storage.new_folder(create_scratch_dir(spark, "retention"), "flows")
    stored_flows = maintenance.append_by_date(
        load_table(spark, data_dir, "flows"), table_path
    )
    group_keys = ["sid", "flow_date"]
    stats_before = materialize(
        stored_flows.groupBy(*group_keys).agg(count("*").alias("flows_before"))
    )
    maintenance.expire_date_partitions(spark, table_path, as_of, storage.remove, days)
    maintenance.compact_date_partitions(spark, table_path, storage.remove)
    retained_flows = spark.read.schema(stored_flows.schema).parquet(
        escape_glob(table_path)
    )
    stats_after = retained_flows.groupBy(*group_keys).agg(
        count("*").alias("flows_after"), F.sum(flow_bytes()).alias("bytes_after")
    )
    return stats_before.join(stats_after, group_keys, "left").fillna(
        0, ["flows_after", "bytes_after"]
    )


def remove_replayed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate flows replayed after restarts, write them to a table, and return the retained records."""
    deduplicated = upkeep.drop_duplicate_flows(load_table(spark, data_dir, "flows"))
    stored_flows = maintenance.append_by_date(
        deduplicated, create_scratch_dir(spark, "flows")
    )
    return stored_flows.select(
        "flow_id", "sid", "stime", "ingest_ts", "copies", "last_ingest_ts"
    )


def stitch_long_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge flow records split by the active timeout into complete sessions."""
    return upkeep.stitch_sessions(load_table(spark, data_dir, "flows"))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's daily volume, ingestion delays, data gaps and implausible record count."""
    return upkeep.compute_feed_health(load_table(spark, data_dir, "flows"))


def upsert_device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the internal device inventory by upserting one batch per ingestion day."""
    flows = load_table(spark, data_dir, "flows")
    return update_device_inventory(flows, create_scratch_dir(spark, "inventory")).drop(
        "last_flow_id"
    )
