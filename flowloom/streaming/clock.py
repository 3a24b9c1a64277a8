"""Event time for services that close flows and hours.

A watermark would not do. It is one clock for all sensors, a single row with a wrong time moves it
for good, and it drops what comes after it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampType

from flowloom.functions.times import DAY, HOUR, SECOND, bucket_start, to_micros
from flowloom.operators.scaling import LookupTable, estimate_row_bytes
from flowloom.sources.sinks import BatchId
from flowloom.sources.tables import materialize_with_metric
from flowloom.sources.versioned import VersionedTable
from flowloom.streaming.runner import Pace, run_batches

CLOCK_CONFIRMATION_WINDOW = HOUR

# A sensor that is missing from this many micro-batches in a row has its clock put forward by a day.
SILENT_BATCHES = 360


class SensorClocks:
    """Each sensor's time in microseconds: now, before this micro-batch, and the furthest it had ever been."""

    def __init__(self, times: DataFrame):
        measures = struct(F.sum(estimate_row_bytes(times)), F.max("clock.now"))
        self.times, (size, latest) = materialize_with_metric(times, measures)
        self._lookup = LookupTable(self.times, size or 0)
        self._latest = latest or 0

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the struct ``clock`` of each row's ``sid``; its times are null until the sensor has one."""
        return self._lookup.join_to(rows, ["sid"], "left")

    @staticmethod
    def has_passed(moment: Column, when: str = "now") -> Column:
        """Whether the attached clock is, or ``before`` or at its ``furthest`` was, beyond the moment."""
        return coalesce(col("clock")[when] > moment, lit(False))

    def just_passed(self, rows: DataFrame, column: str, delay: timedelta) -> DataFrame:
        """The rows whose time or microseconds, plus ``delay``, their sensor's clock has just gone beyond."""
        at = col(column)
        bound = lit(self._latest - to_micros(delay))
        if rows.schema[column].dataType == TimestampType():
            at = unix_micros(at)
            bound = timestamp_micros(bound)
        # The bound for all sensors is a constant, which lets the scan skip files.
        timed = self.attach(rows.filter(col(column) < bound))
        moment = at + to_micros(delay)
        return timed.filter(
            self.has_passed(moment) & ~self.has_passed(moment, "before")
        )


def run_batches_with_clocks(
    stream: DataFrame,
    checkpoint: str,
    pace: Pace,
    lead: timedelta,
    handle: Callable[[DataFrame, SensorClocks, BatchId], None],
) -> StreamingQuery:
    """:func:`run_batches` for rows with ``sid`` and ``ts``, keeping one clock per sensor.

    A sensor's clock is its newest second that a later row, at most an hour on, confirms. Rows more
    than ``lead`` ahead of it wait until it catches up. A lone row from the future thus closes nothing
    and is not lost. Each micro-batch sets the clock afresh, so it also recovers from a burst of them.
    """
    times = "struct<now bigint, before bigint, furthest bigint, silent_batches int>"
    schema = f"sid string, clock {times}, waiting {stream.schema.simpleString()}"
    table = VersionedTable(stream.sparkSession, f"{checkpoint}/clocks", schema)

    def tick(arrived: DataFrame, batch: BatchId) -> None:
        if table.includes(batch):
            return
        stored = table.read()
        rows = arrived.unionByName(
            stored.filter("waiting IS NOT NULL").select("waiting.*")
        )
        clocks = SensorClocks(
            _advance_clocks(
                stored.filter("clock IS NOT NULL").select("sid", "clock"), rows, arrived
            )
        )
        timed = clocks.attach(rows)
        is_due = SensorClocks.has_passed(unix_micros("ts") - to_micros(lead))
        handle(timed.filter(is_due).drop("clock"), clocks, batch)
        waiting = timed.filter(~is_due).select(
            "sid", struct(*rows.columns).alias("waiting")
        )
        table.replace(
            clocks.times.unionByName(waiting, allowMissingColumns=True), batch
        )

    return run_batches(stream, checkpoint, pace, tick)


def _advance_clocks(
    clocks: DataFrame, rows: DataFrame, arrived: DataFrame
) -> DataFrame:
    seconds = rows.select(
        "sid", unix_micros(bucket_start("ts", SECOND)).alias("second")
    ).distinct()
    gap = F.lead("second").over(Window.partitionBy("sid").orderBy("second")) - col(
        "second"
    )
    confirmed = seconds.select(
        "sid",
        F.when(gap <= to_micros(CLOCK_CONFIRMATION_WINDOW), col("second")).alias(
            "confirmed"
        ),
    )
    heard = arrived.selectExpr("sid", "true AS heard")
    evidence = confirmed.unionByName(heard, allowMissingColumns=True).unionByName(
        clocks, allowMissingColumns=True
    )
    sensors = evidence.groupBy("sid").agg(
        *[F.max(name).alias(name) for name in ("confirmed", "heard", "clock")]
    )
    silent_batches = F.when(col("heard"), 0).otherwise(col("clock.silent_batches") + 1)
    leap = F.when(silent_batches == SILENT_BATCHES, to_micros(DAY)).otherwise(0)
    clock = struct(
        (coalesce("confirmed", "clock.now") + leap).alias("now"),
        col("clock.now").alias("before"),
        greatest("clock.now", "clock.furthest").alias("furthest"),
        silent_batches.alias("silent_batches"),
    )
    return sensors.select("sid", clock.alias("clock"))
