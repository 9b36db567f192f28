"""Date and time expressions.

These operate on epoch time, so results are in UTC regardless of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.periods import EPOCH, MICROSECOND, to_micros

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal."""
    return F.timestamp_micros(F.lit(to_micros(timestamp)))


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike ``lit``, this supports ``date.min``."""
    return F.date_from_unix_date(F.lit((day - EPOCH.date()).days))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def event_date() -> Column:
    """Return the UTC date of the ``time`` column, aliased as ``event_date``."""
    return utc_date("time").alias("event_date")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + offset // MICROSECOND)


def cycle_offset_micros(
    timestamp: ColumnOrName, cycle: timedelta, origin: datetime = EPOCH
) -> Column:
    """Return the offset of ``timestamp`` from the start of its cycle, in microseconds."""
    cycle_micros = cycle // MICROSECOND
    return F.pmod(F.unix_micros(timestamp) - to_micros(origin), F.lit(cycle_micros))


def floor_time(
    timestamp: ColumnOrName, interval: timedelta, origin: datetime = EPOCH
) -> Column:
    """Round ``timestamp`` down to the start of its half-open window of length ``interval``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) - cycle_offset_micros(timestamp, interval, origin)
    )


def time_bucket_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to ``timestamp``."""
    return F.call_function(
        "div",
        F.unix_micros(floor_time(timestamp, interval)),
        F.lit(interval // MICROSECOND),
    )


def time_bucket_start(bucket_index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of the bucket with the given ``time_bucket_index``."""
    return F.timestamp_micros(to_column(bucket_index) * (interval // MICROSECOND))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of the week containing ``day``. The epoch was a Thursday, hence the 3-day offset."""
    return F.date_sub(day, F.pmod(F.unix_date(day) + 3, F.lit(7)))


def dates_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the inclusive date range as an array. A reversed range yields null rather than a descending array."""
    return F.when(
        to_column(start_date) <= to_column(end_date), F.sequence(start_date, end_date)
    )


def format_report_date(day: ColumnOrName) -> Column:
    """Format a date for reports, e.g. ``02 Mar 2024``."""
    return F.date_format(day, "dd MMM yyyy")
