"""Engagement queries for the feed and the messenger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import kpis, messaging, posts
from feedlens.operators.activity import PROFILE
from feedlens.operators.filters import filter_trailing_days
from feedlens.plans.morning_reports import WEEK_DAYS
from feedlens.queries.dataset import RUN_DATE, read_logs, feed, messages


def weekly_feed_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feed DAU, views, likes and CTR for each date in the past week."""
    recent_events = filter_trailing_days(feed(spark, folder), RUN_DATE, WEEK_DAYS)
    return kpis.feed_kpis(recent_events).orderBy("event_date")


def feed_kpis_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily feed KPIs, overall and by OS, source and country."""
    return kpis.feed_kpis_by_slice(feed(spark, folder))


def messenger_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily messages, senders and receivers."""
    return kpis.messenger_kpis(messages(spark, folder))


def traffic_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily paid and organic users per product."""
    return kpis.traffic_by_source(*read_logs(spark, folder))


def product_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only, and both."""
    return kpis.product_overlap(*read_logs(spark, folder))


def both_products_dau(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily users active in both the feed and the messenger."""
    return kpis.both_dau(*read_logs(spark, folder))


def message_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages sent and received, and distinct contacts in each direction, per user and date."""
    return messaging.message_activity(messages(spark, folder))


def two_way_message_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily message activity by sender profile for users who both sent and received messages."""
    return messaging.message_activity(messages(spark, folder), PROFILE, how="inner")


def message_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-degree and in-degree distributions of the full message graph."""
    return messaging.degree_distribution(messages(spark, folder))


def feed_engagement_by_messaging(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly feed engagement, segmented by whether users sent or received messages."""
    return messaging.engagement_by_messaging(*read_logs(spark, folder))


def mean_post_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean per-post CTR and pooled CTR for each date."""
    return posts.mean_post_ctr(feed(spark, folder))
