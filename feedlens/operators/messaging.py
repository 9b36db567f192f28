"""Per-user metrics of the sender-receiver message graph.

Rows without a receiver do not count as messages and are ignored throughout. A self-addressed
message counts as both sent and received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date, utc_date, week_start
from feedlens.functions.events import action_flags, ctr, has_receiver
from feedlens.operators.distributions import value_distribution
from feedlens.operators.frames import explode_variants, union_by_name

MESSAGE_COUNTS = ("messages_sent", "users_sent", "messages_received", "users_received")


def _count_by_sender_receiver(messages: DataFrame, by: Sequence[str]) -> DataFrame:
    valid_messages = messages.filter(has_receiver() & F.col("user_id").isNotNull())
    return valid_messages.groupBy(event_date(), "user_id", "receiver_id", *by).count()


def _aggregate_sent(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return pair_counts.groupBy("event_date", "user_id", *by).agg(
        F.sum("count").alias("messages_sent"), F.count("*").alias("users_sent")
    )


def _aggregate_received(pair_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    sender_count = F.count_distinct("user_id") if by else F.count("*")
    return (
        pair_counts.groupBy("event_date", "receiver_id")
        .agg(
            F.sum("count").alias("messages_received"),
            sender_count.alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )


def messages_sent(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``messages_sent`` and distinct receivers (``users_sent``) per date, sender and ``by``."""
    return _aggregate_sent(_count_by_sender_receiver(messages, by), by)


def messages_received(messages: DataFrame) -> DataFrame:
    """Count ``messages_received`` and distinct senders (``users_received``) per date and receiver."""
    return _aggregate_received(_count_by_sender_receiver(messages, ()), ())


def message_activity(
    messages: DataFrame, by: Sequence[str] = (), how: str = "full"
) -> DataFrame:
    """Join sent and received counts per date and user. An ``inner`` join keeps only users with both.

    ``by`` groups the sent counts by sender attributes. The received counts are then repeated
    on each of the user's rows.
    """
    pair_counts = _count_by_sender_receiver(messages, by)
    sent = _aggregate_sent(pair_counts, by)
    received = _aggregate_received(pair_counts, by)
    return sent.join(received, ["event_date", "user_id"], how).fillna(
        0, list(MESSAGE_COUNTS)
    )


def degree_distribution(messages: DataFrame) -> DataFrame:
    """Count users by ``out`` degree (distinct receivers) and ``in`` degree (distinct senders)."""
    edges = messages.filter(has_receiver()).select("user_id", "receiver_id").distinct()
    directions = {"out": {"person": "user_id"}, "in": {"person": "receiver_id"}}
    degrees = (
        edges.select(explode_variants("direction", directions))
        .groupBy("direction", "person")
        .agg(F.count("*").alias("degree"))
    )
    return value_distribution(
        degrees, "degree", ["direction"], max_groups=len(directions)
    ).select("direction", "degree", "users", F.col("p").alias("share"))


def engagement_by_messaging(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute weekly feed engagement, segmented by whether users sent or received messages that week."""
    week = week_start(utc_date("time")).alias("week_start")
    message_roles = {
        "sender": {"user_id": "user_id"},
        "receiver": {"user_id": "receiver_id"},
    }
    role_events = union_by_name(
        feed.select(week, "user_id", F.lit("reader").alias("role"), *action_flags()),
        messages.filter(has_receiver()).select(
            week, explode_variants("role", message_roles)
        ),
    )
    user_weeks = role_events.groupBy("week_start", "user_id").agg(
        *[
            F.bool_or(F.col("role") == role).alias(role)
            for role in ("reader", *message_roles)
        ],
        *sum_columns("views", "likes"),
    )
    segment = (
        F.when(F.col("sender") & F.col("receiver"), "sends_and_receives")
        .when(F.col("sender"), "sends_only")
        .when(F.col("receiver"), "receives_only")
        .otherwise("none")
    )
    return (
        user_weeks.filter("reader")
        .groupBy("week_start", segment.alias("segment"))
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
        .withColumns({"views_per_user": F.col("views") / F.col("users"), "ctr": ctr()})
    )
