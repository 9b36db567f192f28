"""Queries that run each streaming job until it has processed all logs in the dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import new_scratch_dir
from feedlens.operators.monitoring import ALERT_COLUMNS
from feedlens.plans.ingest import LineLoader
from feedlens.queries.dataset import table_path
from feedlens.sources import schemas
from feedlens.sources.outbox import Outbox
from feedlens.sources.tables import Table
from feedlens.streaming import closing, jobs


def _get_log_paths(folder: str) -> tuple[str, str]:
    return table_path(folder, "feed_actions"), table_path(folder, "message_actions")


def _make_temp_paths(spark: SparkSession, *names: str) -> list[str]:
    root = new_scratch_dir(spark, "stream")
    return [f"{root}/{name}" for name in names]


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return DAU, views, likes and CTR per day."""
    target, state_dir = _make_temp_paths(spark, "table", "state")
    jobs.stream_daily_kpis(
        spark, table_path(folder, "feed_actions"), target, state_dir
    ).awaitTermination()
    return Table(spark, target, jobs.DAILY_KPIS_SCHEMA).read()


def stream_both_products_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily count of users active in both the feed and the messenger."""
    target, state_dir = _make_temp_paths(spark, "table", "state")
    jobs.stream_both_dau(
        spark, *_get_log_paths(folder), target, state_dir
    ).awaitTermination()
    return Table(spark, target, jobs.BOTH_DAU_SCHEMA).read()


def stream_experiment_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return arm sizes, pooled CTRs and t-test results for each experiment."""
    target, state_dir = _make_temp_paths(spark, "table", "state")
    sources = table_path(folder, "feed_actions"), table_path(folder, "experiments")
    jobs.stream_experiment_scorecard(
        spark, *sources, target, state_dir
    ).awaitTermination()
    return Table(spark, target, jobs.SCORECARD_SCHEMA).read()


def stream_monitor_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return statistics for six health metrics per platform and 15-minute window."""
    history_path, state_dir = _make_temp_paths(spark, "history", "state")
    jobs.stream_monitor_windows(
        spark, *_get_log_paths(folder), history_path, state_dir
    ).awaitTermination()
    return (
        Table(spark, history_path, jobs.WINDOW_HISTORY_SCHEMA)
        .read()
        .drop("shown_value", "event_date")
    )


def stream_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active alerts in the outbox."""
    history_path, outbox_path, state_dir = _make_temp_paths(
        spark, "history", "outbox", "state"
    )
    jobs.stream_alerts(
        spark, *_get_log_paths(folder), history_path, outbox_path, state_dir
    ).awaitTermination()
    return (
        Outbox(spark, outbox_path)
        .read(jobs.LIVE_ALERTS, jobs.ALERTS_SCHEMA)
        .select(*ALERT_COLUMNS)
    )


def stream_message_lines_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load outcome for each line of the messenger's text extracts."""
    target, quarantine_path, state_dir = _make_temp_paths(
        spark, "messages", "quarantine", "state"
    )
    lines_path = table_path(folder, "message_lines")
    jobs.stream_message_lines(
        spark, lines_path, target, quarantine_path, state_dir
    ).awaitTermination()
    return LineLoader.open(
        spark, schemas.MESSAGES_SCHEMA, target, quarantine_path
    ).outcomes()


def stream_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return feed KPIs, emitted once, for each day that ended at least an hour before the latest event."""
    target, finalized_path, state_dir = _make_temp_paths(
        spark, "table", "closed", "state"
    )
    closing.stream_closed_days(
        spark, table_path(folder, "feed_actions"), target, finalized_path, state_dir
    ).awaitTermination()
    return Table(spark, finalized_path, jobs.DAILY_KPIS_SCHEMA).read()


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return health statistics, emitted once, for windows that ended at least five minutes before the latest event."""
    history_path, finalized_path, state_dir = _make_temp_paths(
        spark, "history", "closed", "state"
    )
    closing.stream_closed_windows(
        spark, *_get_log_paths(folder), history_path, finalized_path, state_dir
    ).awaitTermination()
    return (
        Table(spark, finalized_path, jobs.WINDOW_HISTORY_SCHEMA)
        .read()
        .drop("event_date")
    )
