"""Filter events by date, time and attribute.

Date filters become literal ranges on ``time``, which are pushed down to the file scan. Logs
partitioned by ``event_date`` also get partition pruning on that column.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import any_of, is_in
from feedlens.functions.dates import (
    date_literal,
    timestamp_literal,
    utc_midnight,
    utc_date,
)
from feedlens.periods import MICROSECOND, Period, as_utc, covering_periods

# Maximum number of separate time ranges that one filter pushes down to the scan.
MAX_SCAN_RANGES = 16


def _period_predicate(events: DataFrame, period: Period) -> Column:
    start = date_literal(period.start)
    end = date_literal(period.end)
    predicate = (F.col("time") >= utc_midnight(start)) & (
        F.col("time") < utc_midnight(F.date_add(end, 1))
    )
    if "event_date" in events.columns:
        predicate &= F.col("event_date").between(start, end)
    return predicate


def filter_period(events: DataFrame, period: Period | None) -> DataFrame:
    """Return the events within ``period``, or all events if it is ``None``."""
    return (
        events if period is None else events.filter(_period_predicate(events, period))
    )


def filter_date_range(
    events: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the events from ``start`` to ``end`` inclusive. Both bounds are optional."""
    return filter_period(events, Period(start or date.min, end or date.max))


def filter_trailing_days(events: DataFrame, run_date: date, days: int) -> DataFrame:
    """Return the events from the ``days`` complete days before ``run_date``."""
    return filter_period(events, Period.before(run_date, days))


def filter_previous_day(events: DataFrame, run_date: date) -> DataFrame:
    return filter_trailing_days(events, run_date, 1)


def filter_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the events on any of ``dates``, which may be far apart."""
    ranges = covering_periods(dates, MAX_SCAN_RANGES)
    in_range_df = events.filter(
        any_of([_period_predicate(events, period) for period in ranges])
    )
    if sum(period.days for period in ranges) == len(set(dates)):
        return in_range_df
    return in_range_df.filter(is_in(utc_date("time"), dates))


def exclude_dates(events: DataFrame, dates: Collection[date]) -> DataFrame:
    """Drop the events on ``dates``. The longest contiguous ranges are pushed down to the scan."""
    ranges = sorted(
        covering_periods(dates, len(dates)), key=lambda period: -period.days
    )
    events = events.filter(
        ~any_of(
            [_period_predicate(events, period) for period in ranges[:MAX_SCAN_RANGES]]
        )
    )
    remaining_dates = [
        day for period in ranges[MAX_SCAN_RANGES:] for day in period.dates()
    ]
    return (
        events.filter(~is_in(utc_date("time"), remaining_dates))
        if remaining_dates
        else events
    )


def recent_window(
    events: DataFrame,
    until: datetime,
    length: timedelta,
    offsets: Sequence[timedelta] = (timedelta(0),),
) -> DataFrame:
    """Return the events in the window ``[until - length, until)`` shifted back by each of ``offsets``."""
    time = F.col("time")
    ends = [as_utc(until) - offset for offset in offsets]
    if "event_date" in events.columns:
        window_dates = [
            Period((end - length).date(), (end - MICROSECOND).date()).dates()
            for end in ends
        ]
        events = events.filter(is_in("event_date", sorted(set().union(*window_dates))))
    return events.filter(
        any_of(
            [
                (time >= timestamp_literal(e - length)) & (time < timestamp_literal(e))
                for e in ends
            ]
        )
    )


def filter_by_load_time(
    events: DataFrame, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return the rows with ``loaded_at`` in ``[since, before)``. Both bounds are optional."""
    if since is not None:
        events = events.filter(F.col("loaded_at") >= timestamp_literal(since))
    if before is not None:
        events = events.filter(F.col("loaded_at") < timestamp_literal(before))
    return events


def filter_slice(events: DataFrame, **filters: object) -> DataFrame:
    """Return the rows matching the given column values, e.g. ``os="iOS", exp_group=[1, 2], age=None``."""
    for name, value in filters.items():
        is_collection = isinstance(value, (list, tuple, set, frozenset))
        events = events.filter(
            F.col(name).isin(*value) if is_collection else F.col(name).eqNullSafe(value)
        )
    return events
