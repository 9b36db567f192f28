"""Streaming jobs that incrementally maintain tables with exact results.

Each takes a ``state`` directory on shared storage. Restarting a stream with the same directory resumes it
without losing or duplicating rows, and late rows update the dates they belong to.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlens.functions.columns import is_in, sum_columns
from feedlens.functions.dates import event_date, utc_date
from feedlens.functions.events import ctr
from feedlens.functions.ratios import rounded_ratio
from feedlens.operators import kpis, monitoring
from feedlens.operators.experiments import (
    EXPERIMENT_KEYS,
    UNIT_KEYS,
    Experiments,
    experiment_units,
)
from feedlens.operators.presence import merge_presence
from feedlens.operators.reports import CTR_DECIMALS
from feedlens.operators.scorecards import ctr_scorecard_from_cells
from feedlens.operators.significance import ARM_FLAGS
from feedlens.periods import DAY
from feedlens.plans.ingest import LineLoader
from feedlens.sources import schemas
from feedlens.sources.logs import Source, read_experiments, read_stream
from feedlens.sources.outbox import Outbox, with_message_id
from feedlens.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INSTANT,
    INT,
    TEXT,
    build_schema,
)
from feedlens.sources.tables import PartitionedTable
from feedlens.streaming.incremental import TriggerConfig, IncrementalAggregate, start

LIVE_ALERTS = "live_alerts"

DAILY_KPIS_SCHEMA = build_schema(
    event_date=DATE, dau=BIGINT, views=BIGINT, likes=BIGINT, ctr=DOUBLE
)
BOTH_DAU_SCHEMA = build_schema(event_date=DATE, both_dau=BIGINT)
SCORECARD_SCHEMA = build_schema(
    experiment_id=BIGINT,
    control_users=BIGINT,
    test_users=BIGINT,
    control_ctr=DOUBLE,
    test_ctr=DOUBLE,
    t=DOUBLE,
    p=DOUBLE,
)
WINDOW_HISTORY_SCHEMA = build_schema(
    window_start=INSTANT,
    os=TEXT,
    metric=TEXT,
    points=INT,
    mean_value=DOUBLE,
    std_value=DOUBLE,
    window_value=DOUBLE,
    shown_value=DOUBLE,
    event_date=DATE,
)
ALERTS_SCHEMA = build_schema(
    window_start=INSTANT,
    os=TEXT,
    metric=TEXT,
    current_value=DOUBLE,
    past_value=DOUBLE,
    message=TEXT,
    message_id=TEXT,
    event_date=DATE,
)


def read_feed_stream(
    spark: SparkSession, feed: Source, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    return read_stream(
        spark, feed, schemas.FEED_SCHEMA, "feed log", pace.files_per_batch
    )


def read_app_stream(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    pace: TriggerConfig = TriggerConfig(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Read the feed and message logs as one stream of ``app_events``."""
    message_stream = read_stream(
        spark, messages, schemas.MESSAGES_SCHEMA, "message log", pace.files_per_batch
    )
    return kpis.app_events(read_feed_stream(spark, feed, pace), message_stream, keep)


def build_daily_aggregate(table: PartitionedTable) -> IncrementalAggregate:
    """Build the aggregate that maintains a ``DAILY_KPIS_SCHEMA`` table from feed events."""

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy("event_date", "user_id").agg(
            *sum_columns("views", "likes")
        )

    def rollup(user_days: DataFrame) -> DataFrame:
        return kpis.rollup_user_days(user_days).drop("ctr")

    def publish(daily_totals: DataFrame, dates: list[date]) -> None:
        table.replace(
            daily_totals.withColumn(
                "ctr", rounded_ratio("likes", "views", CTR_DECIMALS)
            ),
            dates,
        )

    return IncrementalAggregate(
        ["user_id"],
        kpis.user_feed_activity,
        merge,
        rollup,
        ["dau", "views", "likes"],
        publish,
    )


def stream_daily_kpis(
    spark: SparkSession,
    feed: Source,
    target: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain one row per date with the feed's DAU, views, likes and rounded CTR."""
    events = read_feed_stream(spark, feed, pace).select("time", "user_id", "action")
    return build_daily_aggregate(
        PartitionedTable(spark, target, DAILY_KPIS_SCHEMA)
    ).follow(events, state, pace)


def stream_both_dau(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    target: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the daily count of users active in both products, regardless of event arrival order."""
    table = PartitionedTable(spark, target, BOTH_DAU_SCHEMA)
    flags = ("in_feed", "in_messenger")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("event_date", "user_id").agg(
            *[F.bool_or(flag).alias(flag) for flag in flags]
        )

    def rollup(user_days: DataFrame) -> DataFrame:
        both_dau = F.count_if(F.col("in_feed") & F.col("in_messenger"))
        return user_days.groupBy("event_date").agg(both_dau.alias("both_dau"))

    def publish(daily_totals: DataFrame, dates: list[date]) -> None:
        table.replace(daily_totals.filter(F.col("both_dau") > 0), dates)

    events = read_app_stream(spark, feed, messages, pace).select(
        event_date(), "user_id", *flags
    )
    return IncrementalAggregate(
        ["user_id"], merge, merge, rollup, ["both_dau"], publish
    ).follow(events, state, pace)


def stream_experiment_scorecard(
    spark: SparkSession,
    feed: Source,
    experiments: Source,
    target: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain each experiment's arm sizes, pooled CTRs and t-test.

    The experiments table is reloaded for every batch, so an experiment registered before it starts is
    picked up without a restart.
    """
    table = PartitionedTable(spark, target, SCORECARD_SCHEMA, "experiment_id")

    def reduce(batch: DataFrame) -> DataFrame:
        definitions = Experiments.from_table(
            read_experiments(batch.sparkSession, experiments)
        )
        return experiment_units(batch, definitions).drop("ctr")

    def merge(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*UNIT_KEYS).agg(*sum_columns("views", "likes"))

    def rollup(units: DataFrame) -> DataFrame:
        return units.groupBy(*EXPERIMENT_KEYS, *ARM_FLAGS, "views", "likes").agg(
            F.count("*").alias("users")
        )

    def publish(cells: DataFrame, experiment_ids: list[int]) -> None:
        table.replace(
            ctr_scorecard_from_cells(
                cells.filter(F.col("users") > 0), len(experiment_ids)
            ),
            experiment_ids,
        )

    events = read_feed_stream(spark, feed, pace).select(
        "time", "user_id", "action", "exp_group"
    )
    aggregate = IncrementalAggregate(
        ["user_id"], reduce, merge, rollup, ["users"], publish, table.partition
    )
    return aggregate.follow(events, state, pace)


def build_window_aggregate(
    history: PartitionedTable, on_update: Callable[[list[date]], None] | None = None
) -> IncrementalAggregate:
    """Build the aggregate that maintains the window history from ``app_events``. ``on_update`` gets the changed dates."""

    def reduce(events: DataFrame) -> DataFrame:
        return monitoring.pack_points(
            events.withColumn("event_date", event_date()), by=["event_date"]
        )

    def rollup(packed: DataFrame) -> DataFrame:
        return (
            monitoring.unpack_points(packed)
            .drop("ctr")
            .withColumn("event_date", event_date())
        )

    def publish(points: DataFrame, dates: list[date]) -> None:
        windows = monitoring.window_stats(points.withColumn("ctr", ctr())).filter(
            F.col("points") > 0
        )
        history.replace(
            windows.withColumn("event_date", utc_date("window_start")), dates
        )
        if on_update is not None:
            on_update(dates)

    merge = partial(merge_presence, counts=monitoring.EVENT_COUNTS)
    count_columns = [metric for metric in monitoring.HEALTH_METRICS if metric != "ctr"]
    return IncrementalAggregate(
        ["block", "user_id", "step"], reduce, merge, rollup, count_columns, publish
    )


def stream_monitor_windows(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    history: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain a history of 15-minute window statistics for the six health metrics per platform."""
    events = read_app_stream(spark, feed, messages, pace).drop("source")
    return build_window_aggregate(
        PartitionedTable(spark, history, WINDOW_HISTORY_SCHEMA)
    ).follow(events, state, pace)


def _include_offset_dates(dates: Collection[date], offset_days: int) -> set[date]:
    return {
        *dates,
        *[
            day + offset_days * DAY
            for day in dates
            if day != (date.max if offset_days > 0 else date.min)
        ],
    }


def stream_alerts(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    history: str,
    outbox: str,
    state: str,
    band_width: float = 1.0,
    band: monitoring.Band = "current",
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Maintain the window history and one outbox alert per window with a day-over-day anomaly.

    A changed window is re-evaluated, as is the next day's window, which uses it as a baseline.
    An alert keeps its ``message_id`` when it is updated, and is removed when its condition no longer holds.
    """
    history_table = PartitionedTable(spark, history, WINDOW_HISTORY_SCHEMA)
    alerts_table = PartitionedTable(
        spark, Outbox(spark, outbox).folder(LIVE_ALERTS), ALERTS_SCHEMA
    )

    def refresh_alerts(changed_dates: list[date]) -> None:
        dates = _include_offset_dates(changed_dates, 1)
        pairs = monitoring.pair_windows(
            history_table.read_partitions(_include_offset_dates(dates, -1))
        )
        alerts = (
            monitoring.detect_anomalies(pairs, band_width, band)
            .withColumn("event_date", utc_date("window_start"))
            .filter(F.col("is_alert") & is_in("event_date", dates))
        )
        alerts_table.replace(
            with_message_id(alerts, LIVE_ALERTS, *monitoring.alert_key()), dates
        )

    events = read_app_stream(spark, feed, messages, pace).drop("source")
    return build_window_aggregate(history_table, refresh_alerts).follow(
        events, state, pace
    )


def _start_line_ingestion(
    spark: SparkSession,
    schema: StructType,
    lines: Source,
    target: str,
    quarantine: str,
    state: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    loader = LineLoader.open(spark, schema, target, quarantine)
    stream = read_stream(
        spark, lines, schemas.LINES_SCHEMA, "extract lines", pace.files_per_batch
    )

    def load_batch(batch: DataFrame, _: int) -> None:
        # Deduplicate, because both copies of a redelivered file may arrive in the same batch.
        loader.load(batch.dropDuplicates(["line_id"]))

    return start(stream.writeStream.foreachBatch(load_batch), state, pace)


def stream_feed_lines(
    spark: SparkSession,
    lines: Source,
    target: str,
    quarantine: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Ingest incoming extract lines into a feed table exactly once."""
    return _start_line_ingestion(
        spark, schemas.FEED_SCHEMA, lines, target, quarantine, state, pace
    )


def stream_message_lines(
    spark: SparkSession,
    lines: Source,
    target: str,
    quarantine: str,
    state: str,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Ingest incoming extract lines into a message table exactly once."""
    return _start_line_ingestion(
        spark, schemas.MESSAGES_SCHEMA, lines, target, quarantine, state, pace
    )
