"""Queries for the audience, live and retention dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import audience, cohorts, diagnosis, posts, sketches
from feedlens.operators.filters import recent_window, filter_trailing_days
from feedlens.operators.slices import FEED_DIMENSIONS, slice_users
from feedlens.periods import DAY
from feedlens.plans.dashboards import AUDIENCE_DAYS, TOP_POST_DAYS
from feedlens.queries.dataset import CHECK_TIME, RUN_DATE, read_logs, feed

DROP_DAY = date(2024, 5, 7)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness (DAU / MAU) for each date."""
    active_users = audience.rolling_active_users(feed(spark, folder))
    return active_users.withColumn("stickiness", F.try_divide("dau", "mau"))


def audience_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count users active in the last 30 days by OS, source, country, gender and age."""
    return audience.audience_profile(
        filter_trailing_days(feed(spark, folder), RUN_DATE, AUDIENCE_DAYS)
    )


def intraday_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare yesterday's activity day over day and week over week, in 15-minute intervals."""
    return audience.intraday_comparison(feed(spark, folder), RUN_DATE - DAY)


def top_posts_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten posts by views over the last seven days, overall and per slice."""
    return posts.top_posts(
        filter_trailing_days(feed(spark, folder), RUN_DATE, TOP_POST_DAYS)
    )


def users_online(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users in a 15-minute window that slides every 5 minutes."""
    return audience.users_online(feed(spark, folder))


def users_online_now(spark: SparkSession, folder: str) -> DataFrame:
    """Count users active in the 15 minutes before ``CHECK_TIME``, overall and per slice."""
    return slice_users(
        recent_window(feed(spark, folder), CHECK_TIME, audience.ONLINE_LOOKBACK),
        (),
        FEED_DIMENSIONS,
    )


def retention_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users, paid vs. organic."""
    return cohorts.retention_by_source(feed(spark, folder))


def weekly_audience_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count weekly new, retained, returning and churned users per product, paid vs. organic."""
    return cohorts.weekly_audience_flows(*read_logs(spark, folder))


def drop_drill_down(spark: SparkSession, folder: str) -> DataFrame:
    """Rank slices by their change in active users on ``DROP_DAY``."""
    return diagnosis.drill_down(feed(spark, folder), DROP_DAY)


def drop_root_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Find the combination of attributes with the largest week-over-week drop."""
    return diagnosis.find_root_cause(feed(spark, folder), DROP_DAY, DROP_DAY - 7 * DAY)


def approx_rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate DAU, WAU and MAU for each slice and date."""
    return sketches.approx_rolling_active_users(feed(spark, folder))


def approx_post_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count views, likes and approximate distinct viewers and likers per post."""
    return sketches.approx_post_reach(feed(spark, folder))


def approx_user_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate daily percentiles of per-user views and CTR."""
    return sketches.approx_user_quantiles(feed(spark, folder))
