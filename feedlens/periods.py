"""Date range and timestamp utilities, all in UTC."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)

# English month names, so that labels do not depend on the machine's locale.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True)
class Period:
    """A range of UTC dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2024-03-22..2024-03-28``, or a single date."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end or start))

    @classmethod
    def before(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days ending the day before ``day``."""
        return cls(day - num_days * DAY, day - DAY)

    @classmethod
    def after(cls, day: date, num_days: int) -> Period:
        """Return the period of ``num_days`` days starting the day after ``day``."""
        return cls(day + DAY, day + num_days * DAY)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def joined(self, other: Period) -> Period:
        """Return the shortest period that covers both this period and ``other``."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def dates(self) -> list[date]:
        return [self.start + offset * DAY for offset in range(self.days)]


def covering_periods(dates: Iterable[date], max_periods: int) -> list[Period]:
    """Cover ``dates`` with at most ``max_periods`` periods, splitting at the largest gaps to minimize total length."""
    sorted_dates = sorted(set(dates))
    if not sorted_dates:
        return []
    gaps = [
        (sorted_dates[index] - sorted_dates[index - 1], index)
        for index in range(1, len(sorted_dates))
    ]
    split_indices = sorted(
        index
        for gap, index in sorted(gaps, reverse=True)[: max_periods - 1]
        if gap > DAY
    )
    bounds = zip([0, *split_indices], [*split_indices, len(sorted_dates)])
    return [
        Period(sorted_dates[start], sorted_dates[stop - 1]) for start, stop in bounds
    ]


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def to_micros(timestamp: datetime) -> int:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return (as_utc(timestamp) - EPOCH) // MICROSECOND


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def format_date(day: date) -> str:
    """Format a date for reports, e.g. ``02 Mar 2024``."""
    return f"{day.day:02d} {MONTHS[day.month - 1]} {day.year}"
