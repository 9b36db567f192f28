"""Jobs that refresh the dashboard tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import audience, cohorts, diagnosis, kpis, messaging, posts
from feedlens.operators.filters import (
    filter_date_range,
    filter_slice,
    filter_trailing_days,
    filter_previous_day,
)
from feedlens.periods import DAY
from feedlens.sources.logs import Source, read_campaigns, read_feed, read_messages
from feedlens.sources.tables import write_results

AUDIENCE_DAYS = 30
TOP_POST_DAYS = 7


def refresh_dashboards(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    campaigns: Source,
    output: str,
) -> None:
    """Rebuild the dashboard tables from events before the run date.

    Writes ``kpis``, ``active_users``, ``audience``, ``intraday``, ``top_posts``, ``product_overlap``,
    ``messenger_users`` by OS, yesterday's ``receivers``, ``engagement_by_messaging``, ``retention``,
    ``audience_flows`` and ``campaign_cohorts``.
    """
    end_date = run_date - DAY
    feed_df = filter_date_range(read_feed(spark, feed), end=end_date)
    messages_df = filter_date_range(read_messages(spark, messages), end=end_date)
    ad_campaigns = filter_slice(read_campaigns(spark, campaigns), kind="ads")
    write_results(
        output,
        kpis=kpis.feed_kpis_by_slice(feed_df),
        active_users=audience.rolling_active_users(feed_df),
        audience=audience.audience_profile(
            filter_trailing_days(feed_df, run_date, AUDIENCE_DAYS)
        ),
        intraday=audience.intraday_comparison(feed_df, end_date),
        top_posts=posts.top_posts(
            filter_trailing_days(feed_df, run_date, TOP_POST_DAYS)
        ),
        product_overlap=kpis.product_overlap(feed_df, messages_df),
        messenger_users=kpis.active_users(messages_df, ["os"]),
        receivers=messaging.messages_received(
            filter_previous_day(messages_df, run_date)
        ),
        engagement_by_messaging=messaging.engagement_by_messaging(feed_df, messages_df),
        retention=cohorts.retention_by_source(feed_df),
        audience_flows=cohorts.weekly_audience_flows(feed_df, messages_df),
        campaign_cohorts=cohorts.campaign_cohort_activity(feed_df, ad_campaigns),
    )


def explain_drop(
    spark: SparkSession, day: date, feed: Source, output: str
) -> DataFrame:
    """Run a root cause analysis for a drop in active users on ``day``.

    Writes ``drill_down`` (each slice's change from the previous week) and ``root_cause`` (the segment
    with the largest drop from the same weekday a week earlier). Returns ``root_cause``.
    """
    feed_df = read_feed(spark, feed)
    return write_results(
        output,
        drill_down=diagnosis.drill_down(feed_df, day),
        root_cause=diagnosis.find_root_cause(feed_df, day, day - 7 * DAY),
    )["root_cause"]
