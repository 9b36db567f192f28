"""Audience metrics for dashboards: active users, audience breakdowns and intraday activity."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import (
    event_date,
    floor_time,
    utc_midnight,
    cycle_offset_micros,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from feedlens.functions.events import TRAFFIC_SOURCES, action_counts
from feedlens.lineage import materialize
from feedlens.operators.filters import filter_dates
from feedlens.operators.frames import (
    date_spine,
    date_span,
    explode_literals,
    melt,
    union_by_name,
)
from feedlens.operators.presence import pack_presence, unpack_presence
from feedlens.operators.slices import ALL, AUDIENCE_DIMENSIONS, SLICE_KEYS, slice_users
from feedlens.periods import DAY, MICROSECOND

ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}
INTRADAY_LAGS = {"today": 0, "day_ago": 1, "week_ago": 7}

# A user counts as online for this long after an event.
ONLINE_LOOKBACK = timedelta(minutes=15)


def rolling_active_users(
    events: DataFrame, windows: Mapping[str, int] = ROLLING_WINDOWS
) -> DataFrame:
    """Compute exact distinct user counts over each trailing window, for every date in the log's range.

    Each visit covers the dates until the user's next visit, so no user is counted twice. Visits are counted
    by date and days until the next visit; only that small aggregate is exploded over the dates it covers.
    """
    packed = pack_presence(events, F.unix_date(event_date()), (), [["user_id"]])
    visits = unpack_presence(packed.repartition("user_id")).withColumn(
        "event_date", F.date_from_unix_date("step")
    )
    next_visit = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_covered = F.least(
        F.datediff(next_visit, "event_date"), F.lit(max(windows.values()))
    )
    visit_counts = materialize(
        visits.withColumn("reach", days_covered).groupBy("event_date", "reach").count()
    )
    exploded = visit_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    ).select(F.date_add("event_date", "age").alias("event_date"), "age", "count")
    user_counts = [
        F.sum(F.when(F.col("age") < days, F.col("count")).otherwise(0)).alias(name)
        for name, days in windows.items()
    ]
    spine = date_spine(events.sparkSession, date_span(visit_counts))
    return (
        spine.join(exploded, "event_date", "left")
        .groupBy("event_date")
        .agg(*user_counts)
    )


def audience_profile(
    events: DataFrame, dimensions: Sequence[str] = AUDIENCE_DIMENSIONS
) -> DataFrame:
    """Return distinct ``users`` per slice and their ``share`` of all users."""
    slices = materialize(slice_users(events, (), (ALL, *dimensions)))
    is_total = F.col("dimension") == ALL
    total_users = slices.filter(is_total).select("users").scalar()
    return slices.filter(~is_total).select(
        *SLICE_KEYS, "users", (F.col("users") / total_users).alias("share")
    )


def intraday_comparison(
    feed: DataFrame,
    day: date,
    slot: timedelta = timedelta(minutes=15),
    lags: Mapping[str, int] = INTRADAY_LAGS,
) -> DataFrame:
    """Compare a day's metrics per time slot with the same slot on earlier days, with one column per lag in days."""
    source_filters = {
        f"{source}_users": F.col("source") == source for source in TRAFFIC_SOURCES
    }
    metrics = ("users", *source_filters, "views", "likes")
    slot_metrics = (
        filter_dates(feed, [day - lag * DAY for lag in lags.values()])
        .groupBy(floor_time("time", slot).alias("start"), "user_id")
        .agg(
            *[
                F.bool_or(condition).alias(name)
                for name, condition in source_filters.items()
            ],
            *action_counts(),
        )
        .groupBy("start")
        .agg(
            F.count("*").alias("users"),
            *[F.count_if(name).alias(name) for name in source_filters],
            *sum_columns("views", "likes"),
        )
    )
    day_start_micros = F.unix_micros(utc_midnight(F.lit(day)))
    observed = melt(slot_metrics, ["start"], metrics, "long").select(
        F.timestamp_micros(day_start_micros + cycle_offset_micros("start", DAY)).alias(
            "slot_start"
        ),
        "metric",
        F.datediff(F.lit(day), utc_date("start")).alias("lag"),
        "value",
    )
    slot_micros = slot // MICROSECOND
    slot_spine = feed.sparkSession.range(0, DAY // slot, 1, 1).select(
        F.timestamp_micros(day_start_micros + F.col("id") * slot_micros).alias(
            "slot_start"
        ),
        explode_literals(metrics).alias("metric"),
    )
    lag_cols = [
        F.sum(F.when(F.col("lag") == lag, F.col("value")).otherwise(0)).alias(name)
        for name, lag in lags.items()
    ]
    return (
        union_by_name(observed, slot_spine)
        .groupBy("slot_start", "metric")
        .agg(*lag_cols)
    )


def users_online(
    events: DataFrame,
    tick: timedelta = timedelta(minutes=5),
    lookback: timedelta = ONLINE_LOOKBACK,
) -> DataFrame:
    """Count distinct users with an event in ``[tick - lookback, tick)``. Ticks with no users are omitted.

    ``is_daily_peak`` marks each date's tick with the most users; ties go to the earliest tick.
    """
    if lookback % tick:
        raise ValueError("lookback must be a whole number of ticks")
    exploded = events.withColumn(
        "ahead", explode_literals(range(1, lookback // tick + 1))
    )
    packed = pack_presence(
        exploded, time_bucket_index("time", tick) + F.col("ahead"), (), [["user_id"]]
    )
    peak_window = Window.partitionBy(utc_date("tick")).orderBy(F.desc("users"), "tick")
    return (
        unpack_presence(packed)
        .groupBy(time_bucket_start("step", tick).alias("tick"))
        .agg(F.count("*").alias("users"))
        .withColumn("is_daily_peak", F.row_number().over(peak_window) == 1)
    )
