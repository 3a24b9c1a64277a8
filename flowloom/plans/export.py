"""Export records as JSON Lines files: flows only, or flows with three side outputs in cache mode."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from flowloom.functions.times import HOUR, bucket_start
from flowloom.operators.caches import (
    CERTIFICATE_CACHE_SCHEMA,
    DNS_CACHE_SCHEMA,
    aggregate_dns_answers,
    aggregate_certificates,
)
from flowloom.operators.fields import Inspector
from flowloom.operators.flow_json import build_flow_documents, extract_line_timestamp
from flowloom.operators.labels import label_payloads
from flowloom.sources.rules import LabelRule
from flowloom.sources.sinks import BatchId
from flowloom.sources.spool import (
    read_hourly_json,
    read_spool,
    write_hourly_json,
    write_spool,
)
from flowloom.sources.storage import escape_glob
from flowloom.sources.tables import materialize

EXTRACTED_RECORD_SCHEMA = (
    "flow_id bigint, ts timestamp, app_label int, "
    "extracted array<struct<pos: int, elem_name: string, option_group: string, direction: int, field_value: string>>"
)


def _with_labels(flows: DataFrame, labelled: DataFrame) -> DataFrame:
    return flows.join(
        labelled.filter("app_label != 0").select("flow_id", "app_label"),
        "flow_id",
        "left",
    )


def export_flows(
    flows: DataFrame,
    spool: str,
    profile: str = "default",
    payloads: DataFrame | None = None,
    label_rules: Sequence[LabelRule] | None = None,
    batch: BatchId | str | None = None,
) -> None:
    """Write flows to a spool, partitioned by sensor. The ``cache`` profile needs ``payloads`` and ``label_rules``."""
    if profile == "cache" and payloads is not None and label_rules is not None:
        flows = _with_labels(flows, label_payloads(payloads, label_rules))
    write_spool(build_flow_documents(flows, profile), spool, batch)


def build_inspection_records(payloads: DataFrame, inspector: Inspector) -> DataFrame:
    """Inspect each payload and return records matching ``EXTRACTED_RECORD_SCHEMA``."""
    return inspector.inspect(payloads).select("flow_id", "ts", "app_label", "extracted")


def write_extracted_records(
    records: DataFrame, folder: str, batch: BatchId | str | None = None
) -> None:
    """Append inspection records with at least one extracted value to hourly JSON files."""
    write_hourly_json(records.filter("size(extracted) > 0"), "ts", folder, "dpi", batch)


def route_records(
    flows: DataFrame,
    payloads: DataFrame,
    dns_sightings: DataFrame,
    cert_sightings: DataFrame,
    inspector: Inspector,
    output: str,
    batch: str,
) -> None:
    """Write the cache mode folders ``flow``, ``dns``, ``tls`` and ``dpi`` under ``output``.

    Rerunning a batch writes only the routes that did not complete.
    """
    inspected = materialize(build_inspection_records(payloads, inspector))
    write_spool(
        build_flow_documents(_with_labels(flows, inspected), "cache"),
        f"{output}/flow",
        batch,
    )
    write_hourly_json(
        aggregate_dns_answers(dns_sightings),
        "hour_start",
        f"{output}/dns",
        "dns",
        batch,
    )
    write_hourly_json(
        aggregate_certificates(cert_sightings),
        "hour_start",
        f"{output}/tls",
        "tls",
        batch,
    )
    write_extracted_records(inspected, f"{output}/dpi", batch)


def summarize_routes(spark: SparkSession, output: str) -> DataFrame:
    """Count the written ``records`` and the flows, hits or values they cover, per route and UTC hour."""
    routes = {
        "flow": read_spool(spark, escape_glob(f"{output}/flow")).select(
            extract_line_timestamp("stime"), lit(1)
        ),
        "dns": read_hourly_json(spark, f"{output}/dns", DNS_CACHE_SCHEMA).select(
            "hour_start", "hits"
        ),
        "tls": read_hourly_json(
            spark, f"{output}/tls", CERTIFICATE_CACHE_SCHEMA
        ).select("hour_start", "hits"),
        "dpi": read_hourly_json(spark, f"{output}/dpi", EXTRACTED_RECORD_SCHEMA).select(
            "ts", size("extracted")
        ),
    }
    route_dfs = [
        df.toDF("ts", "covered").withColumn("route", lit(route))
        for route, df in routes.items()
    ]
    grouped = reduce(DataFrame.unionByName, route_dfs).groupBy(
        "route", bucket_start("ts", HOUR).alias("hour_start")
    )
    return grouped.agg(count("*").alias("records"), F.sum("covered").alias("covered"))
