"""Health metrics and alerts, computed from the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import new_scratch_dir
from feedlens.operators import monitoring
from feedlens.operators.kpis import app_events
from feedlens.plans.alerts import check_for_alerts
from feedlens.queries.dataset import CHECK_TIME, read_logs


def _load_app_events(spark: SparkSession, folder: str) -> DataFrame:
    return app_events(*read_logs(spark, folder))


def _load_paired_windows(spark: SparkSession, folder: str) -> DataFrame:
    metrics_df = monitoring.monitor_points(_load_app_events(spark, folder))
    return monitoring.pair_windows(monitoring.window_stats(metrics_df))


def alert_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert check for one 15-minute window, comparing six metrics per platform with the previous day."""
    outbox_dir = new_scratch_dir(spark, "outbox")
    return check_for_alerts(spark, CHECK_TIME, *read_logs(spark, folder), outbox_dir)


def monitor_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six health metrics per minute and OS."""
    metrics_df = monitoring.monitor_points(
        _load_app_events(spark, folder), platforms=None
    )
    return metrics_df.withColumnRenamed("time", "minute_start")


def day_over_day_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each 15-minute window's metrics with the same window on the previous day."""
    return monitoring.day_over_day(_load_app_events(spark, folder))


def alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the alert rule on every 15-minute window with enough data to evaluate."""
    results_df = monitoring.detect_anomalies(_load_paired_windows(spark, folder))
    return results_df.filter("is_tested").select(
        *monitoring.WINDOW_KEYS,
        "points",
        "current_mean",
        "current_std",
        "past_mean",
        "is_alert",
    )


def alert_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute historical alert rates for alternative thresholds."""
    return monitoring.threshold_sweep(_load_paired_windows(spark, folder))
