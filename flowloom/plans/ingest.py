"""Ingest spool files of flow JSON into the flow table."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, lit

from flowloom.functions.times import utc_date
from flowloom.operators.anomaly.scoring import ModelSet
from flowloom.operators.enrich import EndpointEnricher
from flowloom.operators.flow_json import (
    get_accepted_flows,
    count_lines_by_status,
    parse_flow_lines,
    get_rejected_lines,
)
from flowloom.schemas import FLOW_TABLE_FIELDS
from flowloom.sources.sinks import BatchId, FileConsumer, append_once
from flowloom.sources.spool import file_columns, read_spool
from flowloom.sources.storage import CleanupCallback, Storage, escape_glob, list_files
from flowloom.sources.tables import read_output

ERROR_MODES = ("quarantine", "fail")
FILES_PER_BATCH = 10_000
LEDGER_SCHEMA = "sid string, file_name string, file_path string, line_count bigint, accepted bigint, non_ip bigint, rejected bigint"


class BadLineError(ValueError):
    """Raised when a spool line is rejected and ``on_error`` is ``fail``."""


def get_ledger_path(table: str) -> str:
    """Return the path of the ledger, which records line counts for every file ingested into a flow table."""
    return f"{table.rstrip('/')}_ledger"


def quarantine_rejects(
    parsed: DataFrame,
    quarantine_path: str,
    batch: BatchId | None = None,
    on_error: str = "quarantine",
) -> None:
    """Quarantine rejected lines with their raw text and error, or raise on the first one in ``fail`` mode."""
    if on_error not in ERROR_MODES:
        raise ValueError(f"on_error must be one of {ERROR_MODES}, not {on_error!r}")
    rejects = get_rejected_lines(parsed)
    if on_error == "fail" and (
        bad_line := rejects.select("sid", "file_name", "fault", "bad_keys").first()
    ):
        raise BadLineError(
            f"{bad_line.fault} {bad_line.bad_keys} in {bad_line.file_name} of sensor {bad_line.sid}"
        )
    append_once(rejects, quarantine_path, batch)


class FlowLoader:
    """Validates, enriches, scores and stores batches of spool lines. Shared by the batch jobs and the service.

    Rejected lines go to ``<table>_quarantine`` and per-file line counts to ``<table>_ledger``, which
    is partitioned by date so that it can be compacted and expired like the flow table. Omitting a
    prefix table leaves its enrichment columns empty; omitting models skips scoring. Flows are never
    shuffled as long as the lookup tables fit within the broadcast limit.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        asn_prefixes: DataFrame | None = None,
        country_prefixes: DataFrame | None = None,
        models: DataFrame | None = None,
        on_error: str = "quarantine",
    ):
        self.table = table.rstrip("/")
        self.quarantine = f"{self.table}_quarantine"
        self.ledger = get_ledger_path(table)
        self._spark = spark
        self._tagger = EndpointEnricher(asn_prefixes, country_prefixes)
        self._models = None if models is None else ModelSet(models)
        self._on_error = on_error

    def table_rows(
        self, records: DataFrame, flow_id: str = "xxhash64(uuid())"
    ) -> DataFrame:
        """Convert flow records to the flow table schema; ``flow_id`` defaults to a random 64-bit ID."""
        if self._models:
            scored = self._models.score(records)
        else:
            scored = records.withColumns({"model_name": lit(""), "score": lit(0.0)})
        metadata_cols = {
            "flow_id": expr(flow_id),
            "ingest_ts": current_timestamp(),
            "is_attack": lit(None).cast("boolean"),
            "flow_date": utc_date("stime"),
        }
        return (
            self._tagger.tag(scored)
            .withColumns(metadata_cols)
            .select(*FLOW_TABLE_FIELDS)
        )

    def store(
        self, lines: DataFrame, batch: BatchId, files: DataFrame | None = None
    ) -> None:
        """Store one batch of lines idempotently; a retry writes only the missing outputs.

        ``files`` lists each file's sid, file_name and file_path, so that empty files also get a ledger entry.
        """
        # Persist because three outputs read the parsed lines; only rejected lines keep their raw text.
        parsed = (
            parse_flow_lines(lines)
            .withColumn("json_line", expr("IF(is_valid, NULL, json_line)"))
            .persist()
        )
        line_counts = count_lines_by_status(parsed)
        if files is not None:
            line_counts = files.join(line_counts, files.columns, "full").fillna(0)
        entries = line_counts.withColumns(
            {"batch": lit(str(batch)), "ingest_date": utc_date(current_timestamp())}
        )
        try:
            quarantine_rejects(parsed, self.quarantine, batch, self._on_error)
            append_once(
                self.table_rows(get_accepted_flows(parsed)),
                self.table,
                batch,
                partition_by=["flow_date"],
            )
            append_once(entries, self.ledger, batch, partition_by=["ingest_date"])
        finally:
            parsed.unpersist()

    def accounts(self, batches: Sequence[BatchId]) -> DataFrame:
        """Return the ledger entries for the given batches, one per file."""
        entries = read_output(
            self._spark, self.ledger, f"{LEDGER_SCHEMA}, batch string, ingest_date date"
        )
        return entries.filter(col("batch").isin(*map(str, batches))).drop(
            "batch", "ingest_date"
        )


def ingest_files(
    spark: SparkSession,
    pattern: str,
    table: str,
    sensor_id: str | None = None,
    asn_prefixes: DataFrame | None = None,
    country_prefixes: DataFrame | None = None,
    models: DataFrame | None = None,
    on_error: str = "quarantine",
    batch: str | None = None,
) -> DataFrame:
    """Append flows from all files matching the glob to the table, and return per-file line counts.

    Source files are left in place. Pass a ``batch`` name to make a rerun a no-op.
    """
    loader = FlowLoader(spark, table, asn_prefixes, country_prefixes, models, on_error)
    batch_id = BatchId(batch) if batch else BatchId.first()
    loader.store(read_spool(spark, pattern, sensor_id), batch_id)
    return loader.accounts([batch_id])


class SpoolConsumer:
    """Ingests spool files regardless of age, size or name, and cleans up each one once its rows are stored.

    ``cleanup`` usually comes from ``make_archiver``. To delete the files instead, pass the :class:`Storage`
    that created the spool in this run; any other spool is rejected before a row is stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        loader: FlowLoader,
        cleanup: CleanupCallback | Storage,
        journal: str,
        sensor_id: str | None,
    ):
        self._spark = spark
        self._loader = loader
        self._sensor_id = sensor_id
        self._owner = cleanup if isinstance(cleanup, Storage) else None
        self._consumer = FileConsumer(
            spark, journal, self._store, self._owner.remove if self._owner else cleanup
        )

    def consume(
        self, pattern: str, files_per_batch: int = FILES_PER_BATCH
    ) -> list[BatchId]:
        """Resume any batch interrupted by a crash, then ingest the files currently matching the glob."""
        batches = self._consumer.resume()
        files = (
            list_files(self._spark, [pattern]).collect()
            if Storage(self._spark).matches(pattern)
            else []
        )
        pending = sorted(unquote(row.uri) for row in files)
        if self._owner and not all(map(self._owner.made, pending)):
            raise PermissionError(
                f"{pattern} matches files that this run did not make; archive them instead"
            )
        return batches + [
            self._consumer.consume(paths)
            for paths in itertools.batched(pending, files_per_batch)
        ]

    def _store(self, paths: list[str], batch: BatchId) -> None:
        uris = self._spark.createDataFrame(
            pa.table({"uri": [quote(path) for path in paths]})
        )
        lines = read_spool(
            self._spark, [escape_glob(path) for path in paths], self._sensor_id
        )
        self._loader.store(
            lines, batch, uris.select(*file_columns(self._sensor_id, "uri"))
        )


def consume_spool(
    spark: SparkSession,
    pattern: str,
    loader: FlowLoader,
    cleanup: CleanupCallback | Storage,
    sensor_id: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run a :class:`SpoolConsumer` once over the files matching the glob, and return per-file line counts.

    After a crash, the interrupted batch is completed first, so no line is lost or duplicated.
    """
    consumer = SpoolConsumer(
        spark, loader, cleanup, f"{loader.ledger}/_journal", sensor_id
    )
    return loader.accounts(consumer.consume(pattern, files_per_batch))
