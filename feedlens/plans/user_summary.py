"""User summary table: first and last activity dates and lifetime totals per user."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import utc_date
from feedlens.operators.activity import user_summary
from feedlens.operators.filters import filter_by_load_time
from feedlens.operators.frames import union_by_name
from feedlens.periods import from_micros, to_micros
from feedlens.sources.logs import Source, read_feed, read_messages
from feedlens.sources.schemas import BIGINT, DATE, INSTANT, TEXT, build_schema
from feedlens.sources.snapshots import SnapshotTable

SUMMARY_SCHEMA = build_schema(
    user_id=BIGINT,
    first_date=DATE,
    last_date=DATE,
    first_source=TEXT,
    first_source_at=INSTANT,
    views=BIGINT,
    likes=BIGINT,
    messages=BIGINT,
)

INITIAL_WATERMARK = to_micros(datetime.min)

logger = logging.getLogger(__name__)


def _filter_new_arrivals(
    log: DataFrame, since: int, before: datetime | None
) -> DataFrame:
    return filter_by_load_time(
        log, None if since == INITIAL_WATERMARK else from_micros(since), before
    )


def _batch_watermarks(
    logs: Sequence[DataFrame], watermarks: Sequence[int], before: datetime | None
) -> list[list[int | None]]:
    """Return each log's end watermark per monthly batch: max ``loaded_at`` in microseconds + 1, or None if empty."""
    col_names = [f"log_{i}" for i in range(len(logs))]
    arrivals = [
        _filter_new_arrivals(log, since, before).select(
            "loaded_at", F.unix_micros("loaded_at").alias(name)
        )
        for log, since, name in zip(logs, watermarks, col_names)
    ]
    by_month = union_by_name(*arrivals).groupBy(
        F.unix_date(F.trunc(utc_date("loaded_at"), "month"))
    )
    return [
        batch_ends
        for _, *batch_ends in sorted(
            by_month.agg(*[F.max(name) + 1 for name in col_names]).collect()
        )
    ]


def read_user_summary(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest snapshot of the table maintained by ``merge_user_summary``."""
    return SnapshotTable(spark, target, SUMMARY_SCHEMA).read().drop("first_source_at")


def merge_user_summary(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    arrived_before: datetime | None = None,
) -> DataFrame:
    """Incrementally merge new rows into the user summary, in monthly batches by load time.

    Each snapshot stores a ``loaded_at`` watermark per log, so no batch is counted twice, an interrupted run
    resumes from the next batch, and one log may lag behind the other. If a log's rows can arrive out of
    ``loaded_at`` order, set ``arrived_before`` to a time up to which that log is complete.
    """
    logs = read_feed(spark, feed), read_messages(spark, messages)
    table = SnapshotTable(spark, target, SUMMARY_SCHEMA)
    # If the table stores a single watermark, it applies to both logs.
    watermarks = ((table.positions() or [INITIAL_WATERMARK]) * len(logs))[: len(logs)]
    for month_watermarks in _batch_watermarks(logs, watermarks, arrived_before):
        batch_ends = [
            watermark if end is None else end
            for watermark, end in zip(watermarks, month_watermarks)
        ]
        batch = [
            _filter_new_arrivals(log, since, from_micros(end))
            for log, since, end in zip(logs, watermarks, batch_ends)
        ]
        table.commit(user_summary(*batch, earlier=table.read()), batch_ends)
        watermarks = batch_ends
        logger.info(
            "merged the feed up to %s and the messages up to %s",
            *map(from_micros, batch_ends),
        )
    return read_user_summary(spark, target)
