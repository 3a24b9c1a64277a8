"""Streaming cache mode: writes JSON flow records and hourly JSON for DNS answers, certificates and extracted fields."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from flowloom.functions.times import HOUR, to_micros
from flowloom.operators.caches import (
    CERTIFICATE_CACHE_SCHEMA,
    CERTIFICATES,
    DNS_ANSWERS,
    DNS_CACHE_SCHEMA,
    MAX_HITS,
    CacheSpec,
    split_into_runs,
)
from flowloom.operators.fields import Inspector
from flowloom.operators.flow_json import build_flow_documents, extract_line_timestamp
from flowloom.operators.inspection import (
    extract_dns_sightings,
    extract_certificate_sightings,
    inspect_with_dns_and_tls,
)
from flowloom.operators.meter import truncate_times_to_millis
from flowloom.operators.sessionize import MeterSettings
from flowloom.plans.export import (
    EXTRACTED_RECORD_SCHEMA,
    build_inspection_records,
    write_extracted_records,
)
from flowloom.sources.sinks import BatchId
from flowloom.sources.spool import (
    hour_partition_value,
    read_hourly_json,
    read_spool,
    write_hourly_json,
    write_spool,
)
from flowloom.sources.storage import escape_glob
from flowloom.sources.tables import materialize
from flowloom.streaming.clock import SensorClocks, run_batches_with_clocks
from flowloom.streaming.meter import PACKET_LATENESS, run_meter
from flowloom.streaming.runner import (
    Pace,
    run_batches,
    run_concurrently,
    read_table_stream,
)
from flowloom.streaming.state import KeyedState

DEFAULT_LATENESS = timedelta(minutes=10)


class HourlyCache:
    """Counts sightings per sensor in hourly windows, emitting a record at the hit limit or when its window closes.

    A window closes when the sensor's clock is ``lateness`` past its end. Late sightings are not
    dropped: they produce additional records whose run numbers continue from those already written.
    Each micro-batch uses the batch operator, which distributes hot keys across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        kind: CacheSpec,
        output: str,
        state_dir: str,
        lateness: timedelta,
    ):
        self._kind = kind
        self._output = output
        self._keys = ["sid", "hour_start", *kind.keys]
        self._open_for = HOUR + lateness
        self._closes = unix_micros("hour_start") + to_micros(self._open_for)
        self.open_runs = KeyedState(
            spark, state_dir, f"sid string, {kind.runs_schema}", self._keys
        )

    def advance(
        self, sightings: DataFrame, clocks: SensorClocks, batch_id: BatchId
    ) -> None:
        """Process a micro-batch of sightings, which must include ``sid``. Idempotent per batch."""
        if self.open_runs.includes(batch_id):
            return
        hits = self._kind.hits(sightings, "sid")
        prior_state = self.open_runs.fetch(
            hits,
            lambda state_df: clocks.just_passed(state_df, "hour_start", self._open_for),
        )
        runs = clocks.attach(
            materialize(self._continue_runs(prior_state, hits, clocks))
        )
        is_closed = clocks.has_passed(self._closes)
        completed_records = self._kind.records(
            runs.filter(is_closed | (col("hits") == self._kind.max_hits)).drop("clock")
        )
        write_hourly_json(
            completed_records, "hour_start", self._output, self._kind.name, batch_id
        )
        self.open_runs.update(
            prior_state, self._unfinished_runs(runs.filter(~is_closed)), batch_id
        )

    def _continue_runs(
        self, open_runs: DataFrame, hits: DataFrame, clocks: SensorClocks
    ) -> DataFrame:
        """Split new hits into runs, merging in each open run as two rows: its first hit and its remaining hits."""
        prior_hits = open_runs.selectExpr(
            *self._keys,
            "stack(2, first_seen, least(hits, 1), last_seen, hits - 1) AS (ts, hits)",
        )
        runs = split_into_runs(
            hits.unionByName(prior_hits.filter("hits > 0")), self._kind.max_hits
        )
        if not self._kind.is_numbered:
            return runs
        late_hits = clocks.attach(hits).filter(
            clocks.has_passed(self._closes, "furthest")
        )
        late_hours = [
            hour
            for (hour,) in late_hits.select(hour_partition_value("hour_start"))
            .distinct()
            .collect()
        ]
        written_runs = read_hourly_json(
            hits.sparkSession,
            self._output,
            f"sid string, {self._kind.runs_schema}",
            late_hours,
        )
        prior_runs_by_key = (
            open_runs.withColumn("run_no", col("run_no") - 1)
            .unionByName(written_runs)
            .groupBy(*self._keys)
        )
        runs_with_offset = runs.join(
            prior_runs_by_key.agg(F.max("run_no").alias("runs_written")),
            self._keys,
            "left",
        )
        return runs_with_offset.withColumn(
            "run_no", expr("run_no + coalesce(runs_written, 0)")
        ).drop("runs_written")

    def _unfinished_runs(self, runs: DataFrame) -> DataFrame:
        """Return the open run for each key. If the last run is full, return the next run with zero hits."""
        is_below_limit = col("hits") < self._kind.max_hits
        return runs.groupBy(*self._keys).agg(
            F.max(col("run_no") + (~is_below_limit).cast("int")).alias("run_no"),
            *[
                F.max(when(is_below_limit, col(name))).alias(name)
                for name in ("first_seen", "last_seen")
            ],
            F.sum(when(is_below_limit, col("hits")).otherwise(0)).alias("hits"),
        )


def _start_cache(
    sightings: DataFrame,
    kind: CacheSpec,
    output: str,
    checkpoint: str,
    lateness: timedelta,
    pace: Pace,
) -> StreamingQuery:
    """Start an hourly cache query. The sightings have no sensor ID, so all are assigned an empty ``sid``."""
    cache = HourlyCache(
        sightings.sparkSession, kind, output, f"{checkpoint}/open_runs", lateness
    )
    return run_batches_with_clocks(
        sightings.withColumn("sid", lit("")), checkpoint, pace, HOUR, cache.advance
    )


def start_dns_cache(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_hits: int = MAX_HITS,
    lateness: timedelta = DEFAULT_LATENESS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Write a DNS answer's record when it reaches ``max_hits`` or its window closes; see :class:`HourlyCache`."""
    kind = DNS_ANSWERS._replace(max_hits=max_hits)
    return _start_cache(
        read_table_stream(spark, source, "dns_sightings"),
        kind,
        output,
        checkpoint,
        lateness,
        pace,
    )


def start_certificate_cache(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: timedelta = DEFAULT_LATENESS,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Write one record per certificate when its hourly window closes; see :class:`HourlyCache`."""
    return _start_cache(
        read_table_stream(spark, source, "cert_sightings"),
        CERTIFICATES,
        output,
        checkpoint,
        lateness,
        pace,
    )


def start_field_export(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    inspector: Inspector,
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Inspect payloads streamed from ``source`` and write the extracted field values."""
    records = build_inspection_records(
        read_table_stream(spark, source, "payloads", pace.max_bytes), inspector
    )
    return run_batches(
        records,
        checkpoint,
        pace,
        lambda batch_df, batch_id: write_extracted_records(batch_df, output, batch_id),
    )


def start_cache_mode(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    inspector: Inspector,
    settings: MeterSettings = MeterSettings(),
    pace: Pace = Pace(),
) -> StreamingQuery:
    """Meter and inspect packets from ``source``, writing to ``flow``, ``dns``, ``tls`` and ``dpi`` under ``output``.

    Sightings use the flow's start as their event time but are only available once the flow ends. Each
    hourly window therefore stays open for as long as a flow that started in it can remain open.
    """
    max_flow_lifetime = settings.active + settings.idle + PACKET_LATENESS
    dns_cache, certificate_cache = (
        HourlyCache(
            spark,
            kind,
            f"{output}/{kind.name}",
            f"{checkpoint}/open_{kind.name}",
            max_flow_lifetime,
        )
        for kind in (DNS_ANSWERS, CERTIFICATES)
    )

    def write_outputs(
        flows: DataFrame, clocks: SensorClocks, batch_id: BatchId
    ) -> None:
        inspected_df = materialize(
            inspect_with_dns_and_tls(truncate_times_to_millis(flows), inspector).drop(
                "spayload", "dpayload"
            )
        )
        renamed_df = inspected_df.withColumnsRenamed(
            {"first_packet_id": "flow_id", "stime": "ts"}
        )
        extracted_fields = renamed_df.select(
            "sid", "flow_id", "ts", "ltime", "app_label", "extracted"
        )
        run_concurrently(
            spark,
            lambda: write_spool(
                build_flow_documents(inspected_df, "cache"), f"{output}/flow", batch_id
            ),
            lambda: write_extracted_records(
                extracted_fields, f"{output}/dpi", batch_id
            ),
            lambda: dns_cache.advance(
                extract_dns_sightings(inspected_df), clocks, batch_id
            ),
            lambda: certificate_cache.advance(
                extract_certificate_sightings(inspected_df), clocks, batch_id
            ),
        )

    return run_meter(
        spark, source, checkpoint, write_outputs, settings, PACKET_LATENESS, pace
    )


def read_cache_outputs(spark: SparkSession, output: str) -> DataFrame:
    """Union all outputs of :func:`start_cache_mode` as (route, sid, first_seen, last_seen, hits, content)."""

    def read_hourly_output(route: str, schema: str, *columns: str) -> DataFrame:
        return read_hourly_json(
            spark, f"{output}/{route}", f"sid string, {schema}"
        ).selectExpr("sid", *columns)

    flow_lines = read_spool(spark, escape_glob(f"{output}/flow"))
    stats_columns = ["first_seen", "last_seen", "hits"]
    field_values_expr = (
        "transform(extracted, entry -> concat(entry.elem_name, '=', entry.field_value))"
    )
    dfs_by_route = {
        "flow": flow_lines.select(
            "sid",
            extract_line_timestamp("stime"),
            extract_line_timestamp("ltime"),
            expr("1L"),
            array("json_line"),
        ),
        "dns": read_hourly_output(
            "dns",
            DNS_CACHE_SCHEMA,
            *stats_columns,
            "array(rr_name, string(rr_type), rr_value)",
        ),
        "tls": read_hourly_output(
            "tls", CERTIFICATE_CACHE_SCHEMA, *stats_columns, "array(issuer, serial_no)"
        ),
        "dpi": read_hourly_output(
            "dpi",
            f"{EXTRACTED_RECORD_SCHEMA}, ltime timestamp",
            "ts",
            "ltime",
            "1L",
            field_values_expr,
        ),
    }
    columns = ["route", "sid", *stats_columns, "content"]
    aligned_dfs = [
        df.select(lit(route), "*").toDF(*columns) for route, df in dfs_by_route.items()
    ]
    return reduce(DataFrame.union, aligned_dfs)
