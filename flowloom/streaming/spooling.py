"""Streaming jobs that export flow files to a spool directory and ingest them from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from flowloom.operators.scaling import LookupTable
from flowloom.plans.export import export_flows
from flowloom.plans.ingest import FILES_PER_BATCH, FlowLoader, SpoolConsumer
from flowloom.schemas import TABLE_SCHEMAS
from flowloom.sources.rules import LabelRule
from flowloom.sources.sinks import BatchId
from flowloom.sources.spool import read_spool_stream
from flowloom.sources.storage import make_archiver
from flowloom.streaming.runner import Pace, run_batches, read_table_stream


def start_export(
    spark: SparkSession,
    source: str,
    spool: str,
    checkpoint: str,
    profile: str = "default",
    pace: Pace = Pace(),
    payloads: str | None = None,
    label_rules: Sequence[LabelRule] | None = None,
) -> StreamingQuery:
    """Start a query that exports new flow records under ``source``. Every micro-batch rotates to new files.

    The ``cache`` profile labels each flow using ``label_rules`` and the matching row in the table at
    ``payloads``. That row must exist by the time the flow arrives.
    """
    if profile == "cache" and (payloads is None or label_rules is None):
        raise ValueError("the cache profile needs payloads and label rules")

    def read_payloads(flows: DataFrame) -> DataFrame:
        ids = LookupTable.of(flows.select("flow_id").distinct())
        min_id, max_id, has_nulls = ids.rows.selectExpr(
            "min(flow_id)", "max(flow_id)", "any(flow_id IS NULL)"
        ).first()
        if has_nulls:
            raise ValueError(
                "flows without a flow_id have no payloads to be labelled by; run cache mode on packets"
            )
        payloads_df = flows.sparkSession.read.schema(TABLE_SCHEMAS["payloads"]).parquet(
            payloads
        )
        return ids.join_to(
            payloads_df.filter(col("flow_id").between(min_id, max_id)),
            ["flow_id"],
            "left_semi",
        )

    def export_batch(flows: DataFrame, batch_id: BatchId) -> None:
        export_flows(
            flows,
            spool,
            profile,
            read_payloads(flows) if profile == "cache" else None,
            label_rules,
            batch_id,
        )

    return run_batches(
        read_table_stream(spark, source, "flows", pace.max_bytes),
        checkpoint,
        pace,
        export_batch,
    )


def start_ingest(
    spark: SparkSession,
    pattern: str,
    table: str,
    checkpoint: str,
    sensor_id: str | None = None,
    archive: str | None = None,
    asn_prefixes: DataFrame | None = None,
    country_prefixes: DataFrame | None = None,
    models: DataFrame | None = None,
    pace: Pace = Pace(),
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that ingests spool files matching a glob and moves them to ``archive`` once their rows are stored.

    There is no watermark, so late flows are never dropped. With an archive, every trigger consumes the files
    currently in the spool, so file names can be reused. Without one, files stay in place and are tracked by name.
    """
    loader = FlowLoader(spark, table, asn_prefixes, country_prefixes, models)
    if archive is None:
        return run_batches(
            read_spool_stream(spark, pattern, sensor_id, files_per_batch),
            checkpoint,
            pace,
            loader.store,
        )
    consumer = SpoolConsumer(
        spark, loader, make_archiver(spark, archive), f"{checkpoint}/journal", sensor_id
    )
    rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    return run_batches(
        rate_stream,
        checkpoint,
        pace,
        lambda _df, _batch_id: consumer.consume(pattern, files_per_batch),
    )
