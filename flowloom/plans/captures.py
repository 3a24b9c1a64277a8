"""Offline metering: decode capture files into packets, build flow records and load the flow table."""

from __future__ import annotations

import hashlib
import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, expr, lit, struct, xxhash64

from flowloom.operators.caches import CERTIFICATES, DNS_ANSWERS
from flowloom.operators.classify import with_applabel
from flowloom.operators.fields import Inspector
from flowloom.operators.flow_json import build_flow_documents
from flowloom.operators.frames import decode_frames
from flowloom.operators.inspection import (
    extract_dns_sightings,
    extract_certificate_sightings,
    inspect_with_dns_and_tls,
)
from flowloom.operators.meter import extract_flow_payloads, meter_packets
from flowloom.operators.sessionize import MeterSettings
from flowloom.plans.ingest import FlowLoader
from flowloom.schemas import FLOW_RECORD_FIELDS, PACKET_FIELDS, to_ddl
from flowloom.sources.captures import CAPTURE_SCHEMA, read_capture_list, read_frames
from flowloom.sources.sinks import BatchId, append_once
from flowloom.sources.spool import (
    read_spool,
    spool_pattern,
    write_hourly_json,
    write_spool,
)
from flowloom.sources.storage import Storage, escape_glob
from flowloom.sources.tables import materialize, read_output

log = logging.getLogger(__name__)

FIRST_FRAME_FIELDS = {"file_id": "bigint", "frame_no": "bigint"}


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _serialize_options(settings: MeterSettings, classify: bool) -> str:
    """Serialize the options that, together with the input files, determine a run's flows."""
    return f"idle={settings.idle} active={settings.active} payload_bytes={settings.payload_bytes} classify={classify}"


class CaptureRun:
    """A resumable pipeline from a ``find_captures`` DataFrame to flows. Each step's output is written once.

    The run name is a hash of the input files, their sizes and timestamps, and the options. Output goes
    to ``<output>/<name>``. An identical run resumes after the last completed step, and any other run
    starts from scratch. With ``classify``, flows get an application label.
    """

    def __init__(
        self,
        captures: DataFrame,
        output: str,
        settings: MeterSettings = MeterSettings(),
        classify: bool = False,
    ):
        self._spark = captures.sparkSession
        self._captures = captures
        self._settings = settings
        self._classify = classify
        fingerprint = captures.select(
            count("*"), bit_xor(xxhash64(*captures.columns))
        ).first()
        self.name = (
            f"captures-{_digest(*fingerprint, _serialize_options(settings, classify))}"
        )
        self.folder = f"{output}/{self.name}"

    @cached_property
    def _decoded(self) -> DataFrame:
        """Decoded packets and file errors, written to one table so that the captures are read only once."""
        folder = f"{self.folder}/packets"
        frames = read_frames(self._captures)
        decoded = decode_frames(frames).withColumn(
            "kind", expr("IF(fault IS NULL, 'packet', 'fault')")
        )
        append_once(decoded, folder, self.name, partition_by=["kind"])
        return self._spark.read.schema(decoded.schema).parquet(escape_glob(folder))

    def faults(self) -> DataFrame:
        """Return the files that could not be fully read, with the ``fault`` and the ``frame_no`` where it occurred."""
        return self._decoded.filter("kind = 'fault'").select(
            "file_id", "sid", "file_name", "fault", "frame_no"
        )

    def packets(self) -> DataFrame:
        """Write and return the packet table. Corrupt files are logged, and packets before the error are kept."""
        decoded = self._decoded
        if fault_count := decoded.filter("kind = 'fault'").count():
            log.warning(
                "%d capture files are unreadable or cut off; see %s/packets/kind=fault",
                fault_count,
                self.folder,
            )
        return decoded.filter("kind = 'packet'").select(
            *FIRST_FRAME_FIELDS, *PACKET_FIELDS
        )

    def _numbered_packets(self) -> DataFrame:
        return self.packets().withColumn("packet_id", struct(*FIRST_FRAME_FIELDS))

    def flows(self) -> DataFrame:
        """Write and return the flow records; ``file_id`` and ``frame_no`` identify each flow's first packet."""
        folder = f"{self.folder}/flows"
        flows = with_applabel(
            meter_packets(self._numbered_packets(), self._settings), self._classify
        )
        append_once(
            flows.select("first_packet_id.*", *FLOW_RECORD_FIELDS), folder, self.name
        )
        return self._spark.read.schema(
            to_ddl(FIRST_FRAME_FIELDS | FLOW_RECORD_FIELDS)
        ).parquet(escape_glob(folder))

    def inspection_folder(self, inspector: Inspector) -> str:
        """Return the folder where :meth:`inspect` writes ``flows``, ``dns`` and ``tls`` for this inspector."""
        return f"{self.folder}/inspection-{_digest(inspector)}"

    def inspect(self, inspector: Inspector) -> DataFrame:
        """Run deep packet inspection, write the flows and hourly per-sensor DNS and TLS caches, and return the flows."""
        folder = self.inspection_folder(inspector)
        records = inspect_with_dns_and_tls(
            extract_flow_payloads(self._numbered_packets(), self._settings), inspector
        ).selectExpr(
            *"first_packet_id.* sid stime proto saddr sport daddr dport app_label".split(),
            "transform(extracted, entry -> struct(entry.elem_name, entry.field_value)) AS extracted",
            *"dns_answers server_name certificates".split(),
        )
        append_once(records, f"{folder}/flows", self.name)
        stored = read_output(self._spark, f"{folder}/flows", records.schema)
        for spec, sightings in (
            (DNS_ANSWERS, extract_dns_sightings(stored)),
            (CERTIFICATES, extract_certificate_sightings(stored)),
        ):
            cache = spec.collapse(sightings, "sid")
            write_hourly_json(
                cache, "hour_start", f"{folder}/{spec.name}", spec.name, self.name
            )
        return stored


def inspect_capture_list(
    spark: SparkSession,
    list_file: str,
    output: str,
    inspector: Inspector,
    settings: MeterSettings = MeterSettings(),
    sensor_id: str | None = None,
    file_id: Column | None = None,
) -> DataFrame:
    """Run offline deep packet inspection on the captures listed in a text file; see :meth:`CaptureRun.inspect`."""
    return CaptureRun(
        read_capture_list(spark, list_file, sensor_id, file_id), output, settings
    ).inspect(inspector)


def load_captures(
    captures: DataFrame,
    output: str,
    loader: FlowLoader,
    settings: MeterSettings = MeterSettings(),
    classify: bool = False,
) -> DataFrame:
    """Meter captures that are not yet loaded, export and ingest their flows, and return per-file line counts.

    Before a capture is processed, its path, size, run and options are registered in
    ``<table>_captures``. A later call resumes an interrupted run with exactly its registered files and
    starts a separate run for new captures, so each flow is stored once. Captures already loaded with
    different options are rejected, since the table cannot hold both versions of their flows.
    """
    spark = captures.sparkSession
    options = _serialize_options(settings, classify)
    storage = Storage(spark)
    registry_path = f"{loader.table}_captures"
    join_keys = ["file_path", "file_bytes"]

    def read_registry() -> DataFrame:
        return read_output(
            spark, registry_path, f"{CAPTURE_SCHEMA}, options string, run string"
        )

    registered = read_registry().join(
        captures.select(*join_keys, col("sid").alias("new_sid")), join_keys
    )
    if conflict := registered.filter(
        (col("options") != options) | expr("sid != new_sid")
    ).first():
        raise ValueError(
            f"{loader.table} already holds {conflict.file_path} for sensor {conflict.sid} with {conflict.options}"
        )
    new_captures = materialize(
        captures.join(registered, join_keys, "left_anti").select(*captures.columns)
    )
    if not new_captures.isEmpty():
        staging_path = storage.new_folder(registry_path, "_draft")
        new_captures.withColumn("options", lit(options)).write.parquet(staging_path)
        storage.move(
            staging_path,
            f"{registry_path}/run={CaptureRun(new_captures, output, settings, classify).name}",
        )

    runs = (
        read_registry().join(captures, join_keys, "left_semi").select("run").distinct()
    )
    run_names = sorted(row.run for row in runs.collect())
    for name in run_names:
        if not storage.exists(f"{registry_path}/run={name}/_loaded"):
            files = read_registry().filter(col("run") == name).select(*captures.columns)
            run = CaptureRun(files, output, settings, classify)
            write_spool(build_flow_documents(run.flows()), f"{run.folder}/spool", name)
            loader.store(
                read_spool(spark, spool_pattern(f"{run.folder}/spool")), BatchId(name)
            )
            storage.write_text(f"{registry_path}/run={name}/_loaded", "")
    return loader.accounts([BatchId(name) for name in run_names])
