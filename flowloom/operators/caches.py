"""Aggregate repeated DNS answers and certificate sightings into hourly records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lower

from flowloom.functions.times import HOUR, SECOND, bucket_index, bucket_start
from flowloom.operators.scaling import LookupTable, sum_preceding
from flowloom.schemas import to_ddl
from flowloom.sources.tables import materialize_with_metric

MAX_HITS = 1024
UNLIMITED = 2**63 - 1
ANSWER_KEYS = ["rr_name", "rr_type", "rr_value"]
CERTIFICATE_KEYS = ["issuer", "serial_no"]

_HIT_STATS_SCHEMA = "first_seen timestamp, last_seen timestamp, hits bigint"
DNS_CACHE_SCHEMA = f"hour_start timestamp, rr_name string, rr_type int, rr_value string, run_no bigint, {_HIT_STATS_SCHEMA}"
CERTIFICATE_CACHE_SCHEMA = (
    f"hour_start timestamp, issuer string, serial_no string, {_HIT_STATS_SCHEMA}"
)


def dns_answers(sightings: DataFrame) -> DataFrame:
    """Filter to responses with a non-null value and lowercase ``rr_name``."""
    return sightings.filter("is_response AND rr_value IS NOT NULL").withColumn(
        "rr_name", lower("rr_name")
    )


def identified_certificates(sightings: DataFrame) -> DataFrame:
    """Filter to sightings that have both an issuer and a serial number."""
    return sightings.filter("issuer IS NOT NULL AND serial_no IS NOT NULL")


def _hit_aggregates(hit_count: Column) -> list[Column]:
    return [
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        hit_count.alias("hits"),
    ]


class CacheSpec(NamedTuple):
    """Cache definition: ``keys`` maps grouping columns to their types and ``select`` filters the sightings."""

    name: str
    keys: Mapping[str, str]
    select: Callable[[DataFrame], DataFrame]
    max_hits: int = UNLIMITED

    @property
    def is_numbered(self) -> bool:
        """Whether a key can have multiple records per hour, distinguished by ``run_no``."""
        return self.max_hits != UNLIMITED

    @property
    def runs_schema(self) -> str:
        return f"hour_start timestamp, {to_ddl(self.keys)}, run_no bigint, {_HIT_STATS_SCHEMA}"

    def hits(self, sightings: DataFrame, *extra_keys: str) -> DataFrame:
        """Convert sightings to input rows for :func:`split_into_runs`, with one hit per row."""
        hour_start = bucket_start("ts", HOUR).alias("hour_start")
        return self.select(sightings).select(
            *extra_keys, hour_start, *self.keys, "ts", expr("1L AS hits")
        )

    def records(self, runs: DataFrame) -> DataFrame:
        return runs if self.is_numbered else runs.drop("run_no")

    def collapse(self, sightings: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate sightings into one record per UTC hour, key and run."""
        return self.records(
            split_into_runs(self.hits(sightings, *extra_keys), self.max_hits)
        )


DNS_ANSWERS = CacheSpec(
    "dns", dict(zip(ANSWER_KEYS, ["string", "int", "string"])), dns_answers, MAX_HITS
)
CERTIFICATES = CacheSpec(
    "tls", dict.fromkeys(CERTIFICATE_KEYS, "string"), identified_certificates
)


def aggregate_certificates(sightings: DataFrame) -> DataFrame:
    """Return one record per UTC hour and certificate."""
    return CERTIFICATES.collapse(sightings)


def aggregate_dns_answers(sightings: DataFrame, max_hits: int = MAX_HITS) -> DataFrame:
    """Return one record per UTC hour, answer and run of at most ``max_hits`` sightings."""
    return DNS_ANSWERS._replace(max_hits=max_hits).collapse(sightings)


def split_into_runs(hits: DataFrame, max_hits: int) -> DataFrame:
    """Split each key's hits, ordered by ``ts``, into runs of at most ``max_hits``, numbered from 1.

    All columns other than ``ts`` and ``hits`` form the grouping key. Nearly all keys fit in one run
    and need only a plain aggregation. Only hot keys are sorted, partitioned by second so that each
    is distributed over up to 3600 tasks.
    """
    keys = hits.drop("ts", "hits").columns
    totals = hits.groupBy(*keys).agg(*_hit_aggregates(F.sum("hits")))
    max_observed_hits = 0
    if max_hits != UNLIMITED:
        totals, max_observed_hits = materialize_with_metric(totals, F.max("hits"))
    is_hot_key = col("hits") > max_hits
    single_runs = totals.filter(~is_hot_key).selectExpr(
        *keys, "1L AS run_no", "first_seen", "last_seen", "hits"
    )
    if (max_observed_hits or 0) <= max_hits:
        return single_runs

    bucket_keys = [*keys, "second"]
    hits_per_timestamp = (
        LookupTable.of(totals.filter(is_hot_key).select(*keys))
        .join_to(hits, keys, "left_semi")
        .groupBy(*keys, "ts")
        .agg(F.sum("hits").alias("hits"))
        .withColumn("second", bucket_index("ts", SECOND))
    )
    hits_per_second = hits_per_timestamp.groupBy(*bucket_keys).agg(
        F.sum("hits").alias("hits")
    )
    hour_window = Window.partitionBy(*keys).orderBy("second")
    offsets = hits_per_second.select(
        *bucket_keys, sum_preceding("hits", hour_window).alias("offset")
    )
    preceding_hits = col("offset") + sum_preceding(
        "hits", Window.partitionBy(*bucket_keys).orderBy("ts")
    )
    run_numbers = expr(
        f"sequence(before DIV {max_hits} + 1, (before + hits - 1) DIV {max_hits} + 1)"
    )
    hits_in_run = expr(
        f"least(before + hits, run_no * {max_hits}) - greatest(before, (run_no - 1) * {max_hits})"
    )
    hot_key_runs = (
        hits_per_timestamp.join(offsets, bucket_keys)
        .withColumn("before", preceding_hits)
        .withColumn("run_no", explode(run_numbers))
        .groupBy(*keys, "run_no")
        .agg(*_hit_aggregates(F.sum(hits_in_run)))
    )
    return single_runs.unionByName(hot_key_runs)
