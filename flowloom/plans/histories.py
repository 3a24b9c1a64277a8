"""Incremental daily updates of the device inventory and the passive DNS history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, unix_date, xxhash64

from flowloom.operators.histories import (
    DEVICE_HISTORY,
    PASSIVE_DNS_HISTORY,
    HistorySpec,
)
from flowloom.sources.storage import escape_glob, create_scratch_dir, scratch_scope
from flowloom.sources.versioned import VersionedTable

# The most recent days are excluded from the rollup because late-arriving rows can still change them.
LATE_DATA_DAYS = 3
DAYS_PER_ROLLUP = 7


def update_device_inventory(
    flows: DataFrame, folder: str, before: date | None = None, feed: str = ""
) -> DataFrame:
    """Merge flows into the stored inventory by ingest date and return it; see :func:`update_history`."""
    return update_history(DEVICE_HISTORY, flows, folder, before, feed)


def update_passive_dns(
    sightings: DataFrame, folder: str, before: date | None = None, feed: str = ""
) -> DataFrame:
    """Merge DNS answers into the stored history by date and return it; see :func:`update_history`."""
    return update_history(PASSIVE_DNS_HISTORY, sightings, folder, before, feed)


def update_history(
    spec: HistorySpec,
    df: DataFrame,
    folder: str,
    before: date | None = None,
    feed: str = "",
) -> DataFrame:
    """Upsert the new or changed days of ``df`` earlier than ``before``, and return the full history.

    Pass all of a ``feed``'s rows so far for the affected days. The most complete aggregate per key and
    day is kept, so late rows are picked up, reruns are idempotent, and rows that have since expired at
    the source are retained. Feeds are additive, so rows delivered only as an increment need their own
    feed name.

    Each run writes only the changed days. Once seven more days are outside the late-data window, they
    are rolled up into one row per key, and readers merge that rollup with the remaining recent days.
    """
    spark = df.sparkSession
    daily_table = VersionedTable(
        spark, f"{folder}/days", f"day int, feed string, {spec.schema}", part_by="day"
    )
    rollup_table = VersionedTable(spark, f"{folder}/total", spec.schema)
    daily = spec.daily(df)
    if before is not None:
        daily = daily.filter(col("day") < before)
    _write_changed_days(
        spec,
        daily_table,
        daily.withColumns({"day": unix_date("day"), "feed": lit(feed)}),
        feed,
    )

    # The metadata of both tables maps each stored day to a checksum of every feed's latest aggregates.
    checksums = daily_table.current.notes
    stable_days = {
        day: checksums[day] for day in sorted(checksums, key=int)[:-LATE_DATA_DAYS]
    }

    def get_rollup_days() -> dict:
        return (
            rollup_table.current.notes
            if rollup_table.current.notes.items() <= checksums.items()
            else {}
        )

    def merge_days(days: dict) -> DataFrame:
        recent = spec.across_feeds(
            daily_table.read(
                [int(day) for day in days.keys() - get_rollup_days().keys()]
            )
        )
        return spec.merge(
            recent.unionByName(rollup_table.read()) if get_rollup_days() else recent
        )

    if len(stable_days) - len(get_rollup_days()) >= DAYS_PER_ROLLUP:
        rollup_table.replace(merge_days(stable_days), None, notes=stable_days)
    return merge_days(checksums).select(*rollup_table.read().columns)


def _write_changed_days(
    spec: HistorySpec, table: VersionedTable, daily: DataFrame, feed: str
) -> None:
    """Upsert each changed day in date order. The input is read once, regardless of how many days it covers."""
    spark = daily.sparkSession
    with scratch_scope():
        staging_path = create_scratch_dir(spark, "days")
        daily.write.partitionBy("day").parquet(staging_path)
        staged = spark.read.schema(daily.schema).parquet(escape_glob(staging_path))
        for day, checksum in sorted(
            staged.groupBy("day").agg(bit_xor(xxhash64(*daily.columns))).collect()
        ):
            feed_checksums = table.current.notes.get(str(day), {})
            if feed_checksums.get(feed) != checksum:
                updates = staged.filter(col("day") == day)
                merged = (
                    spec.fullest(table.read([day]).unionByName(updates))
                    if feed_checksums
                    else updates
                )
                table.replace(
                    merged,
                    None,
                    [day],
                    table.current.notes | {str(day): feed_checksums | {feed: checksum}},
                )
