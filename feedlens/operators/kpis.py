"""Daily KPIs for the feed, the messenger and both products combined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date
from feedlens.functions.events import (
    TRAFFIC_SOURCES,
    action_counts,
    action_flags,
    ctr,
    has_receiver,
    one_if,
)
from feedlens.operators.frames import explode_variants
from feedlens.operators.series import KPI_METRICS, daily_metrics
from feedlens.operators.slices import FEED_DIMENSIONS, SLICE_KEYS

PRODUCTS = ("feed", "messenger")


def user_feed_activity(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``views`` and ``likes`` per date, user and ``by``, for every user with any feed event."""
    return feed.groupBy(event_date(), "user_id", *by).agg(*action_counts())


def rollup_user_days(user_days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``user_feed_activity`` to ``dau``, ``views``, ``likes`` and ``ctr`` per date."""
    grouped = user_days.groupBy("event_date", *by)
    return grouped.agg(
        F.count("*").alias("dau"), *sum_columns("views", "likes")
    ).withColumn("ctr", ctr())


def feed_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily active users, views, likes and CTR."""
    return rollup_user_days(user_feed_activity(feed, by), by)


def feed_kpis_by_slice(
    feed: DataFrame, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Compute ``feed_kpis`` for every slice of the given dimensions in a single scan."""
    metrics = daily_metrics(feed, KPI_METRICS, dimensions)
    return metrics.select("event_date", *SLICE_KEYS, *KPI_METRICS, ctr().alias("ctr"))


def messenger_kpis(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count daily messages, senders and receivers. Rows without a receiver still count toward senders."""
    roles = {True: {"person": "user_id"}, False: {"person": "receiver_id"}}
    participant_counts = (
        messages.select(event_date(), *by, explode_variants("sends", roles))
        .filter(F.col("person").isNotNull())
        .groupBy("event_date", *by, "sends", "person")
        .count()
    )
    is_sender = F.col("sends")
    return (
        participant_counts.groupBy("event_date", *by)
        .agg(
            F.sum(F.when(is_sender, 0).otherwise(F.col("count"))).alias("messages"),
            F.count_if(is_sender).alias("senders"),
            F.count_if(~is_sender).alias("receivers"),
        )
        .withColumn("messages_per_sender", F.try_divide("messages", "senders"))
    )


def active_users(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct ``users`` per date and ``by``. Accepts feed or message events."""
    return events.groupBy(event_date(), *by).agg(
        F.count_distinct("user_id").alias("users")
    )


def union_product_events(
    feed_counts: DataFrame, messages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build ``app_events`` from feed rows that already have ``views`` and ``likes`` columns."""
    shared_columns = ("time", "user_id", "os", "source", *extra_columns)
    zero = F.lit(0)
    feed_rows = feed_counts.select(*shared_columns, "views", "likes").withColumns(
        {"messages": zero, "in_feed": F.lit(True), "in_messenger": F.lit(False)}
    )
    message_rows = messages.select(
        *shared_columns, one_if(has_receiver()).alias("messages")
    ).withColumns(
        {
            "views": zero,
            "likes": zero,
            "in_feed": F.lit(False),
            "in_messenger": F.lit(True),
        }
    )
    return feed_rows.unionByName(message_rows)


def app_events(
    feed: DataFrame, messages: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union feed and message events, adding ``in_<product>`` flags and per-row event counts.

    Aggregating this union avoids a join between the logs, which could duplicate or drop rows.
    ``extra_columns`` lists additional columns to select from both logs.
    """
    return union_product_events(
        feed.select("*", *action_flags()), messages, extra_columns
    )


def app_kpis(events: DataFrame) -> DataFrame:
    """Compute all daily KPIs of both products for the dates present in ``app_events``.

    The columns are ``feed_dau``, ``messenger_dau``, ``both_dau``, ``views``, ``likes``,
    ``messages``, ``ctr``, and each product's users by traffic source, such as ``feed_ads``.
    Spark prunes the columns that the caller does not use.
    """
    audiences = {f"{product}_dau": F.col(f"in_{product}") for product in PRODUCTS}
    audiences |= {
        f"{product}_{source}": F.col(f"in_{product}") & (F.col("source") == source)
        for product in PRODUCTS
        for source in TRAFFIC_SOURCES
    }
    counts = sum_columns("views", "likes", "messages")
    user_days = events.groupBy(event_date(), "user_id").agg(
        *[F.bool_or(condition).alias(name) for name, condition in audiences.items()],
        *counts,
    )
    return (
        user_days.groupBy("event_date")
        .agg(
            *[F.count_if(name).alias(name) for name in audiences],
            F.count_if(F.col("feed_dau") & F.col("messenger_dau")).alias("both_dau"),
            *counts,
        )
        .withColumn("ctr", ctr())
    )


def both_dau(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users active in both products, omitting dates with no such users."""
    return (
        app_kpis(app_events(feed, messages))
        .select("event_date", "both_dau")
        .filter(F.col("both_dau") > 0)
    )


def product_overlap(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Split daily users into feed only, messenger only and both. Received messages do not count as activity."""
    feed_users = F.col("feed_dau")
    messenger_users = F.col("messenger_dau")
    overlap_users = F.col("both_dau")
    return app_kpis(app_events(feed, messages)).select(
        "event_date",
        (feed_users - overlap_users).alias("feed_only"),
        (messenger_users - overlap_users).alias("messenger_only"),
        overlap_users.alias("both_products"),
        F.try_divide(overlap_users, feed_users + messenger_users - overlap_users).alias(
            "both_share"
        ),
    )


def traffic_by_source(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count daily users per product, with one column per traffic source. Zero counts become null."""
    product_columns = {
        product: {
            "users": f"{product}_dau",
            **{
                source: F.nullifzero(f"{product}_{source}")
                for source in TRAFFIC_SOURCES
            },
        }
        for product in PRODUCTS
    }
    return (
        app_kpis(app_events(feed, messages))
        .select("event_date", explode_variants("log_name", product_columns))
        .filter(F.col("users") > 0)
        .select("log_name", "event_date", *TRAFFIC_SOURCES)
    )
