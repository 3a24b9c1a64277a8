"""UTC timestamp arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer floor division; ``floor(a / b)`` would cast to double and could lose precision."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def bucket_index(ts: Column | str, width: timedelta) -> Column:
    """Return the epoch-based index of the time bucket of size ``width`` that contains ``ts``."""
    return floor_div(unix_micros(ts), to_micros(width))


def bucket_index_to_timestamp(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the bucket at ``index``."""
    return timestamp_micros(index * to_micros(width))


def bucket_start(ts: Column | str, width: timedelta) -> Column:
    """Truncate ``ts`` to the start of its time bucket of size ``width``."""
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(width))))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in microseconds; negative if ``end`` precedes ``start``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(bucket_index(ts, DAY).cast("int"))


def format_utc_millis(ts: Column | str) -> Column:
    """Format a timestamp as UTC ``YYYY-MM-DD HH:MM:SS.mmm``; ``date_format`` would use the session time zone."""
    epoch_micros = unix_micros(ts)

    def format_component(unit: timedelta, parent_unit: timedelta, width: int) -> Column:
        value = call_function(
            "div", pmod(epoch_micros, lit(to_micros(parent_unit))), lit(to_micros(unit))
        )
        return lpad(value.cast("string"), width, "0")

    time_of_day = concat_ws(
        ":",
        format_component(HOUR, DAY, 2),
        format_component(MINUTE, HOUR, 2),
        format_component(SECOND, MINUTE, 2),
    )
    return concat(
        utc_date(ts).cast("string"),
        lit(" "),
        time_of_day,
        lit("."),
        format_component(MILLISECOND, SECOND, 3),
    )


def parse_utc_millis(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` as UTC, truncated to milliseconds. Return null for invalid input."""
    is_well_formed = text.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?\z"
    )
    return when(
        is_well_formed, concat(substring(text, 1, 23), lit("Z")).try_cast("timestamp")
    )
