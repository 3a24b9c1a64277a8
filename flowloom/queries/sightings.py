"""Cache, history and audit queries for DNS answers and certificates observed by sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowloom.operators import caches, naming
from flowloom.operators.audits import certificate_audit
from flowloom.plans.histories import update_passive_dns
from flowloom.sources.storage import create_scratch_dir
from flowloom.sources.tables import load_table


def dedup_dns(
    spark: SparkSession, data_dir: str, max_hits: int = caches.MAX_HITS
) -> DataFrame:
    """Deduplicate DNS answers within each hour, with at most ``max_hits`` sightings per output record."""
    return caches.aggregate_dns_answers(
        load_table(spark, data_dir, "dns_sightings"), max_hits
    )


def dedup_tls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate certificate sightings to one record per certificate per hour."""
    return caches.aggregate_certificates(load_table(spark, data_dir, "cert_sightings"))


def upsert_passive_dns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the passive DNS history by upserting answers in daily batches."""
    return update_passive_dns(
        load_table(spark, data_dir, "dns_sightings"),
        create_scratch_dir(spark, "passive_dns"),
    )


def name_flow_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest DNS name that resolved to each flow's destination in the preceding 24 hours."""
    flows = load_table(spark, data_dir, "flows").select("flow_id", "daddr", "stime")
    return naming.with_destination_names(
        flows, load_table(spark, data_dir, "dns_sightings")
    ).drop("stime")


def resolve_cname_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each DNS alias to its canonical name and addresses, or flag it as leading to a CNAME loop."""
    return naming.follow_aliases(load_table(spark, data_dir, "dns_sightings"))


def detect_dns_tunnels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize DNS queries per zone and flag zones with many long names as possible DNS exfiltration."""
    return naming.profile_dns_zones(
        load_table(spark, data_dir, "dns_sightings"),
        load_table(spark, data_dir, "flows"),
    )


def audit_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expired, not-yet-valid and self-issued certificates with the number of affected hosts."""
    return certificate_audit(
        load_table(spark, data_dir, "cert_sightings"),
        load_table(spark, data_dir, "flows"),
    )
