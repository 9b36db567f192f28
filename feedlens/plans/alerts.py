"""Health check job that raises anomaly alerts every 15 minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import timestamp_literal
from feedlens.functions.events import PLATFORMS
from feedlens.lineage import materialize
from feedlens.operators import monitoring
from feedlens.operators.filters import recent_window
from feedlens.operators.frames import create_local_df, melt, union_by_name
from feedlens.operators.kpis import app_events
from feedlens.periods import DAY, MICROSECOND, as_utc
from feedlens.sources.logs import Source, read_feed, read_messages
from feedlens.sources.outbox import Outbox

ALERTS = "alerts"
CHECK_RESULT_COLUMNS = (
    "os",
    "metric",
    "current_mean",
    "current_std",
    "past_mean",
    "is_alert",
    "current_value",
    "past_value",
    "message",
)


def check_for_alerts(
    spark: SparkSession,
    check_time: datetime,
    feed: Source,
    messages: Source,
    outbox: str,
    band_width: float = 1.0,
    band: monitoring.Band = "current",
) -> DataFrame:
    """Compare the last 15 minutes with the same window yesterday and write alerts to the outbox.

    Each distinct event time is one data point. The points of each alerting metric are attached as chart data.
    Returns check results for all six metrics on every platform, including platforms with no events.
    """
    window_duration = monitoring.QUARTER_HOUR
    outbox_store = Outbox(spark, outbox)
    end = as_utc(check_time)
    start = end - window_duration
    offsets = (timedelta(0), DAY)
    logs = read_feed(spark, feed), read_messages(spark, messages)
    events = app_events(
        *[recent_window(log, end, window_duration, offsets) for log in logs]
    )
    points = materialize(monitoring.monitor_points(events, grain=MICROSECOND))
    placeholder_rows = [(start - offset, os) for offset in offsets for os in PLATFORMS]
    window_stats = monitoring.window_stats(
        union_by_name(
            points,
            create_local_df(spark, placeholder_rows, "time timestamp, os string"),
        ),
        window_duration,
        start,
    )
    check_results = materialize(
        monitoring.detect_anomalies(
            monitoring.pair_windows(window_stats), band_width, band
        ).filter(F.col("window_start") == timestamp_literal(start))
    )
    alerts = check_results.filter("is_alert").select(*monitoring.ALERT_COLUMNS)
    chart_data = melt(
        points.filter(F.col("time") >= timestamp_literal(start)),
        ["time", "os"],
        monitoring.HEALTH_METRICS,
    )
    outbox_store.attach(
        ALERTS,
        f"{start:%Y%m%dT%H%M%S}",
        chart_data.dropna().join(alerts, ["os", "metric"], "left_semi"),
    )
    outbox_store.post(ALERTS, alerts, *monitoring.alert_key())
    return check_results.select(*CHECK_RESULT_COLUMNS)
