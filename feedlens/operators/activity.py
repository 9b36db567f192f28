"""Per-user feed and message activity: the daily base table, slice report, export and lifetime totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date, utc_date
from feedlens.functions.events import action_flags, has_receiver, timestamped_value
from feedlens.operators.frames import repartition_by_keys, union_by_name
from feedlens.operators.joins import salt
from feedlens.operators.kpis import app_events, user_feed_activity
from feedlens.operators.messaging import messages_sent
from feedlens.operators.slices import SLICE_KEYS, explode_slices

PROFILE = ("os", "gender", "age")
COUNTS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)
EXPORT_ATTRIBUTES = ("country", "exp_group", "os", "source")


def _aggregate_message_activity(messages: DataFrame) -> DataFrame:
    # A single hash aggregate produces two kinds of rows: sender-receiver pairs and sender profiles.
    user_day_keys = ["event_date", "user_id"]
    extra_key_sets = [["receiver_id"], PROFILE]
    aggregated = (
        messages.filter(has_receiver())
        .withColumn("event_date", event_date())
        .groupingSets(
            [[*user_day_keys, *keys] for keys in extra_key_sets],
            *user_day_keys,
            "receiver_id",
            *PROFILE,
        )
        .agg(F.count("*").alias("messages"), F.max("time").alias("time"))
    )
    is_receiver = F.col("receives")
    is_sender = has_receiver() & ~is_receiver
    receiver_flags = F.when(has_receiver(), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    participants = aggregated.withColumn("receives", F.explode(receiver_flags)).select(
        "event_date",
        F.when(is_receiver, F.col("receiver_id"))
        .otherwise(F.col("user_id"))
        .alias("user_id"),
        salt("user_id", "receiver_id").alias("_salt"),
        *PROFILE,
        F.when(~has_receiver(), F.col("time")).alias("time"),
        F.when(is_sender, F.col("messages")).alias("messages_sent"),
        F.when(is_sender, 1).alias("users_sent"),
        F.when(is_receiver, F.col("messages")).alias("messages_received"),
        F.when(is_receiver, 1).alias("users_received"),
    )
    # Aggregating per user in the same task would double its hash tables. Salting spreads users with many contacts.
    return repartition_by_keys(participants, *user_day_keys, "_salt").drop("_salt")


def user_day_activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per date and user who had feed activity, sent a message or received one.

    Each profile attribute is the latest non-null value from the user's own events on that date, in
    either log, so a user falls into exactly one slice of each dimension.
    """
    user_day_keys = ["event_date", "user_id"]
    actions = feed.select(event_date(), "user_id", *PROFILE, "time", *action_flags())
    combined = union_by_name(actions, _aggregate_message_activity(messages))
    # Picking the latest value needs a sort aggregate, so first hash-aggregate to one row per user, date and profile.
    # Repartition those rows across all tasks, as they take several times their shuffle size in memory.
    profiles = combined.groupBy(*user_day_keys, *PROFILE).agg(
        F.max("time").alias("time"), *sum_columns(*COUNTS)
    )
    return (
        repartition_by_keys(profiles, *user_day_keys)
        .groupBy(*user_day_keys)
        .agg(
            *[F.max(timestamped_value(name))["value"].alias(name) for name in PROFILE],
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in COUNTS],
        )
    )


def slice_report(
    user_days: DataFrame, dimensions: Sequence[str] = PROFILE
) -> DataFrame:
    """Sum the six count columns of ``user_day_activity`` per date and slice.

    ``users_sent`` and ``users_received`` are sums of per-user counts, so they count sender-receiver pairs.
    """
    sliced = explode_slices(user_days, dimensions)
    return sliced.groupBy("event_date", *SLICE_KEYS).agg(*sum_columns(*COUNTS))


def user_export(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return likes and views per date, user and attributes, with the distinct recipient count as ``messages``.

    Each log is aggregated before the join, so join fan-out cannot inflate the feed counts.
    """
    recipient_counts = messages_sent(messages).select(
        "event_date", "user_id", "users_sent"
    )
    return (
        user_feed_activity(feed, EXPORT_ATTRIBUTES)
        .join(recipient_counts, ["event_date", "user_id"], "left")
        .select(
            "event_date",
            "user_id",
            *EXPORT_ATTRIBUTES,
            "likes",
            "views",
            F.coalesce("users_sent", F.lit(0)).alias("messages"),
        )
    )


def user_summary(
    feed: DataFrame, messages: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Return each user's first and last active date, first traffic source and totals.

    ``earlier`` is an existing summary of other events, merged in incrementally. ``first_source_at`` stores
    the first source's timestamp, so the result does not depend on how events are split between summaries.
    """
    totals = sum_columns("views", "likes", "messages")
    partial_summaries = (
        app_events(feed, messages)
        .groupBy("user_id", F.col("source").alias("first_source"))
        .agg(
            utc_date(F.min("time")).alias("first_date"),
            utc_date(F.max("time")).alias("last_date"),
            F.min("time").alias("first_source_at"),
            *totals,
        )
    )
    if earlier is not None:
        partial_summaries = partial_summaries.unionByName(earlier)
    first_seen: Column = F.min(timestamped_value("first_source", "first_source_at"))
    return partial_summaries.groupBy("user_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        first_seen["value"].alias("first_source"),
        first_seen["time"].alias("first_source_at"),
        *totals,
    )
