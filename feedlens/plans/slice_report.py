"""Slice report: daily feed and messenger activity by OS, gender and age, partitioned by date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import is_in
from feedlens.lineage import materialize
from feedlens.operators.activity import COUNTS, slice_report, user_day_activity
from feedlens.operators.filters import filter_by_load_time, filter_period, filter_dates
from feedlens.operators.frames import collect_event_dates
from feedlens.operators.slices import SLICE_KEYS
from feedlens.periods import DAY, Period
from feedlens.sources.logs import Source, read_feed, read_messages
from feedlens.sources.schemas import BIGINT, DATE, TEXT, build_schema
from feedlens.sources.tables import PartitionedTable, open_partitioned_table

REPORT_SCHEMA = build_schema(
    event_date=DATE,
    dimension=TEXT,
    dimension_value=TEXT,
    **dict.fromkeys(COUNTS, BIGINT),
)

logger = logging.getLogger(__name__)


def _open_logs_and_table(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    arrived_before: datetime | None,
) -> tuple[list[DataFrame], PartitionedTable]:
    logs = [read_feed(spark, feed), read_messages(spark, messages)]
    table = open_partitioned_table(spark, target, REPORT_SCHEMA)
    table.create()
    return [filter_by_load_time(log, before=arrived_before) for log in logs], table


def _load_dates(
    logs: Sequence[DataFrame],
    table: PartitionedTable,
    dates: Sequence[date],
    arrived_before: datetime | None = None,
) -> None:
    user_days = user_day_activity(*[filter_dates(log, dates) for log in logs])
    table.replace(slice_report(user_days), dates)
    table.mark_finished(dates, arrived_before)
    logger.info(
        "stored the slice report of %d dates from %s to %s",
        len(dates),
        dates[0],
        dates[-1],
    )


def load_daily_report(
    spark: SparkSession, run_date: date, feed: Source, messages: Source, target: str
) -> DataFrame:
    """Write the slice report for the day before ``run_date``, overwriting only that partition."""
    logs, table = _open_logs_and_table(spark, feed, messages, target, None)
    _load_dates(logs, table, [run_date - DAY])
    return table.read_partitions([run_date - DAY])


def backfill_report(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    period: Period | None = None,
    arrived_before: datetime | None = None,
    dates_per_step: int = 45,
) -> DataFrame:
    """Backfill all unfinished partitions of the slice report and return the full table.

    Dates are loaded in batches. Each batch reads only its own dates and commits independently, so an
    interrupted run resumes from the first unfinished batch. A date loaded with an ``arrived_before``
    cutoff counts as unfinished for any run with a later cutoff or no cutoff.
    """
    logs, table = _open_logs_and_table(spark, feed, messages, target, arrived_before)
    pending = table.unfinished(
        collect_event_dates(*[filter_period(log, period) for log in logs]),
        arrived_before,
    )
    for offset in range(0, len(pending), dates_per_step):
        _load_dates(
            logs, table, pending[offset : offset + dates_per_step], arrived_before
        )
    return table.read()


def restate_report(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    arrived_since: datetime | None,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Recompute the slice report partitions affected by new or late-arriving rows.

    Distinct counts and latest profiles cannot be updated incrementally, so each affected date is fully
    rebuilt; other dates are neither read from the logs nor written. Returns the full table with a
    ``change`` column: ``inserted``, ``updated`` or ``unchanged``.
    """
    logs, table = _open_logs_and_table(spark, feed, messages, target, arrived_before)
    affected_dates = collect_event_dates(
        *[filter_by_load_time(log, since=arrived_since) for log in logs]
    )
    join_keys = ["event_date", *SLICE_KEYS]
    counts = F.struct(*COUNTS)
    previous = materialize(
        table.read_partitions(affected_dates).select(
            *join_keys, counts.alias("previous")
        )
    )
    if affected_dates:
        _load_dates(logs, table, affected_dates, arrived_before)
    change_type = (
        F.when(
            ~is_in("event_date", affected_dates) | (F.col("previous") == counts),
            "unchanged",
        )
        .when(F.isnull("previous"), "inserted")
        .otherwise("updated")
    )
    return (
        table.read()
        .join(previous, join_keys, "left")
        .select(*REPORT_SCHEMA.names, change_type.alias("change"))
    )
