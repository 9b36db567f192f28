"""Digest messages and chart data for the morning reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.dates import format_report_date
from feedlens.functions.ratios import rounded_ratio
from feedlens.functions.text import format_metrics_message
from feedlens.operators.frames import date_spine
from feedlens.periods import Period, format_date

CTR_DECIMALS = 4

# Metric label -> source column, for each digest.
FEED_DIGEST_METRICS = {"DAU": "dau", "Views": "views", "Likes": "likes", "CTR": "ctr"}
APP_DIGEST_METRICS = {
    "Users of both products": "both_dau",
    "Messages": "messages",
    "Feed DAU": "feed_dau",
    "Views": "views",
    "Likes": "likes",
    "CTR": "ctr",
}

# Series name -> source column, for each chart.
FEED_CHARTS = {name: {name: name} for name in FEED_DIGEST_METRICS.values()}
APP_CHARTS = {
    "dau": {"feed_dau": "feed_dau", "messenger_dau": "messenger_dau"},
    "feed": {"views": "views", "likes": "likes"},
    "ctr": {"ctr": "ctr"},
    "feed_traffic": {"ads": "feed_ads", "organic": "feed_organic"},
    "messenger_traffic": {"ads": "messenger_ads", "organic": "messenger_organic"},
    "messenger": {"messages": "messages"},
}
APP_CHART_TITLES = {
    "dau": "Daily users of the feed and the messenger",
    "feed": "Views and likes",
    "ctr": "CTR",
    "feed_traffic": "Feed users by traffic source",
    "messenger_traffic": "Messenger users by traffic source",
    "messenger": "Messages",
}


def build_digests(
    daily_kpis: DataFrame, title: str, metrics: Mapping[str, str]
) -> DataFrame:
    """Build one digest per row of daily KPIs: the metrics, with CTR rounded, and a formatted ``message``."""
    heading = F.concat(F.lit(f"{title} for "), "date_label")
    return (
        daily_kpis.withColumn("ctr", rounded_ratio("likes", "views", CTR_DECIMALS))
        .select(
            "event_date",
            format_report_date("event_date").alias("date_label"),
            *metrics.values(),
        )
        .withColumn("message", format_metrics_message(heading, metrics))
    )


def build_feed_digests(daily_kpis: DataFrame) -> DataFrame:
    """Build digests from the output of ``feed_kpis``."""
    return build_digests(daily_kpis, "Feed report", FEED_DIGEST_METRICS)


def build_app_digests(daily_kpis: DataFrame) -> DataFrame:
    """Build digests from the output of ``app_kpis``."""
    return build_digests(daily_kpis, "App report", APP_DIGEST_METRICS)


def format_trend_heading(period: Period, title: str = "Feed metrics") -> str:
    return f"{title} from {format_date(period.start)} to {format_date(period.end)}"


def fill_missing_dates(daily_kpis: DataFrame, period: Period) -> DataFrame:
    """Return daily KPIs for every date in the period, filling counts with 0 on missing dates."""
    count_cols = [name for name, dtype in daily_kpis.dtypes if dtype == "bigint"]
    return (
        date_spine(daily_kpis.sparkSession, period)
        .join(daily_kpis, "event_date", "left")
        .fillna(0, count_cols)
    )


def chart_data(
    daily_kpis: DataFrame, charts: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Unpivot daily KPIs to one ``value`` per chart (``section``), ``series`` and date."""
    points = [
        F.struct(
            F.lit(chart).alias("section"),
            F.lit(series).alias("series"),
            F.col("event_date"),
            F.col(source_col).cast("double").alias("value"),
        )
        for chart, series_cols in charts.items()
        for series, source_col in series_cols.items()
    ]
    return daily_kpis.select(F.inline(F.array(*points)))
