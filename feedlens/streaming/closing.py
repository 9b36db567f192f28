"""Streams that write each window once to an append-only table after its allowed lateness has passed.

These streams maintain the same exact aggregate tables as ``jobs``, so no row is ever dropped. A row that
arrives after its window is finalized still updates the aggregate table, but not the finalized copy.

The watermark is based on the maximum event time, with each row's event time capped at its ``loaded_at``.
This prevents device clock skew from finalizing windows early.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.dates import timestamp_literal, utc_midnight, shift_timestamp
from feedlens.lineage import materialize
from feedlens.operators import monitoring
from feedlens.periods import DAY, EPOCH, from_micros
from feedlens.sources.logs import Source
from feedlens.sources.tables import PartitionedTable
from feedlens.streaming import jobs
from feedlens.streaming.incremental import TriggerConfig, IncrementalAggregate, start


def stream_closed_days(
    spark: SparkSession,
    feed: Source,
    target: str,
    closed: str,
    state: str,
    wait_minutes: int = 60,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain exact daily KPIs in ``target`` and append each day to ``closed`` once the watermark reaches its end."""
    aggregate_table = PartitionedTable(spark, target, jobs.DAILY_KPIS_SCHEMA)
    events = jobs.read_feed_stream(spark, feed, pace).select(
        "time", "user_id", "action", "loaded_at"
    )
    finalizer = _WindowFinalizer(
        aggregate_table,
        closed,
        ["event_date"],
        shift_timestamp(utc_midnight("event_date"), DAY),
        timedelta(minutes=wait_minutes),
    )
    return finalizer.follow(
        jobs.build_daily_aggregate(aggregate_table), events, state, pace
    )


def stream_closed_windows(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    history: str,
    closed: str,
    state: str,
    wait_minutes: int = 5,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the exact ``history`` and append each 15-minute window to ``closed`` once the watermark reaches its end."""
    aggregate_table = PartitionedTable(spark, history, jobs.WINDOW_HISTORY_SCHEMA)
    events = jobs.read_app_stream(spark, feed, messages, pace, keep=["loaded_at"]).drop(
        "source"
    )
    window_end = shift_timestamp("window_start", monitoring.QUARTER_HOUR)
    finalizer = _WindowFinalizer(
        aggregate_table,
        closed,
        list(monitoring.WINDOW_KEYS),
        window_end,
        timedelta(minutes=wait_minutes),
    )
    return finalizer.follow(
        jobs.build_window_aggregate(aggregate_table), events, state, pace
    )


class _WindowFinalizer:
    """Appends aggregate rows to the finalized table, once per ``key``, when the watermark reaches their ``end``."""

    def __init__(
        self,
        aggregate_table: PartitionedTable,
        closed: str,
        key: list[str],
        end: Column,
        allowed_lateness: timedelta,
    ) -> None:
        self.exact = aggregate_table
        self.closed = PartitionedTable(
            aggregate_table.spark, closed, aggregate_table.schema
        )
        self.key = key
        self.end = end
        self.wait = allowed_lateness

    def follow(
        self,
        aggregate: IncrementalAggregate,
        events: DataFrame,
        state: str,
        pace: TriggerConfig,
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            aggregate.absorb(state, batch_df, batch_id)
            (max_event_micros,) = batch_df.agg(
                F.unix_micros(F.max(F.least("time", "loaded_at")))
            ).first()
            if max_event_micros is not None:
                self._close(max(from_micros(max_event_micros), EPOCH) - self.wait)

        return start(events.writeStream.foreachBatch(process_batch), state, pace)

    def _close(self, watermark: datetime) -> None:
        pending_dates = self.closed.unfinished(
            [day for day in self.exact.dates() if day <= watermark.date()]
        )
        finalized_df = self.exact.read_partitions(pending_dates).filter(
            self.end <= timestamp_literal(watermark)
        )
        self.closed.append(
            materialize(
                finalized_df.join(
                    self.closed.read_partitions(pending_dates), self.key, "left_anti"
                )
            )
        )
        self.closed.mark_finished(
            [day for day in pending_dates if day < watermark.date()]
        )
