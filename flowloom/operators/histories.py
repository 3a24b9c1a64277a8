"""Incrementally maintained history tables built from daily aggregates: the device inventory and passive DNS.

Merging is order-independent, so late-arriving data and batch boundaries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from flowloom.functions.addresses import is_private
from flowloom.functions.times import utc_date
from flowloom.operators.caches import ANSWER_KEYS, dns_answers


def _aggregate_columns(
    agg_func: Callable[[str], Column], columns: Sequence[str]
) -> list[Column]:
    return [agg_func(name).alias(name) for name in columns]


@dataclass(frozen=True)
class HistorySpec:
    """Defines a per-key summary: first-seen time, the columns of the ``latest`` sighting, and ``counts``.

    ``sightings`` maps the input to summary rows with a ``day`` column. ``day_counts`` count
    days rather than sightings.
    """

    schema: str
    sightings: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    latest: Sequence[str]
    counts: Sequence[str]
    day_counts: Sequence[str] = ()

    def daily(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per key and ``day``."""
        return self._within_days(self.sightings(df))

    def fullest(self, snapshots: DataFrame) -> DataFrame:
        """Deduplicate overlapping snapshots to one row per key, day and ``feed``, keeping the most complete counts."""
        return self._combine(
            snapshots, ["day", "feed"], F.max(struct(*self.counts, *self.day_counts))
        )

    def across_feeds(self, snapshots: DataFrame) -> DataFrame:
        """Aggregate across feeds to one row per key and day, ready for :meth:`merge`."""
        return self._within_days(snapshots).drop("day")

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge summaries into one row per key. The rows of a key must cover disjoint days."""
        return self._combine(
            df, [], struct(*_aggregate_columns(F.sum, [*self.counts, *self.day_counts]))
        )

    def _within_days(self, df: DataFrame) -> DataFrame:
        return self._combine(
            df,
            ["day"],
            struct(
                *_aggregate_columns(F.sum, self.counts),
                *_aggregate_columns(F.max, self.day_counts),
            ),
        )

    def _combine(
        self, df: DataFrame, extra_keys: Sequence[str], totals: Column
    ) -> DataFrame:
        combined = df.groupBy(*self.keys, *extra_keys).agg(
            *_aggregate_columns(F.min, ["first_seen"]),
            F.max(struct(*self.latest)).alias("latest"),
            totals.alias("totals"),
        )
        return combined.select(
            *self.keys, *extra_keys, "first_seen", "latest.*", "totals.*"
        )


def _device_sightings(flows: DataFrame) -> DataFrame:
    endpoints = flows.withColumn("day", utc_date("ingest_ts")).selectExpr(
        "day",
        "sid",
        "stime AS first_seen",
        "stime AS last_seen",
        "vlan AS last_vlan",
        "flow_id AS last_flow_id",
        "stack(2, saddr, 1L, 0L, sbytes, daddr, 0L, 1L, dbytes) AS (addr, flows_opened, flows_received, bytes_sent)",
    )
    return endpoints.filter(is_private(col("addr")))


def _dns_answer_sightings(sightings: DataFrame) -> DataFrame:
    answers = dns_answers(sightings).withColumn("day", utc_date("ts"))
    return answers.selectExpr(
        "day",
        *ANSWER_KEYS,
        "ts AS first_seen",
        "ts AS last_seen",
        "1L AS hits",
        "1L AS days_seen",
        "ttl AS last_ttl",
    )


# Private addresses, aggregated by flow ingestion date. The VLAN comes from the latest flow.
DEVICE_HISTORY = HistorySpec(
    "sid string, addr string, first_seen timestamp, last_seen timestamp, flows_opened bigint, "
    "flows_received bigint, bytes_sent bigint, last_vlan bigint, last_flow_id bigint",
    _device_sightings,
    keys=("addr", "sid"),
    latest=("last_seen", "last_flow_id", "last_vlan"),
    counts=("flows_opened", "flows_received", "bytes_sent"),
)

# DNS answers, aggregated by event date. The TTL is the maximum among the latest sightings.
PASSIVE_DNS_HISTORY = HistorySpec(
    "rr_name string, rr_type int, rr_value string, first_seen timestamp, last_seen timestamp, "
    "hits bigint, days_seen bigint, last_ttl bigint",
    _dns_answer_sightings,
    keys=ANSWER_KEYS,
    latest=("last_seen", "last_ttl"),
    counts=("hits",),
    day_counts=("days_seen",),
)
