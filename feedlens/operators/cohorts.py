"""Cohort analysis: retention, weekly audience flows and the activity of users acquired by ad campaigns.

Users are aggregated to counts per first date and active date, so the table's size is bounded by the date range.
Later steps, such as joining campaigns and filling in inactive days, operate on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import dates_between, event_date, utc_date, week_start
from feedlens.functions.events import TRAFFIC_SOURCES, action_counts
from feedlens.lineage import materialize
from feedlens.operators.frames import explode_variants, union_by_name

FLOWS = ("new", "retained", "returned", "lost")


def _last_date(activity: DataFrame) -> Column:
    return activity.select(F.max("event_date")).scalar()


def _encode_timestamped_source() -> Column:
    """Encode ``timestamped_value("source")`` as a single integer, which is much cheaper to aggregate with ``min``.

    The low three bits hold the source's sort position relative to the known sources; odd values are exact
    matches. This is enough to break timestamp ties, since all unknown sources decode to the same label.
    """
    source = F.col("source")
    rank = sum(
        (source >= known).cast("int") + (source > known).cast("int")
        for known in TRAFFIC_SOURCES
    )
    return F.unix_micros("time") * 8 + rank


def _decode_source(encoded_source: Column) -> Column:
    rank = F.pmod(encoded_source, F.lit(8))
    source_cases = [
        F.when(rank == 2 * index + 1, name)
        for index, name in enumerate(sorted(TRAFFIC_SOURCES))
    ]
    return F.coalesce(*source_cases, F.lit("other"))


def retention_by_source(feed: DataFrame) -> DataFrame:
    """Compute day-N retention: the share of each day's new users active exactly ``day_number`` days later.

    Users are attributed to their first non-null source; anything but paid or organic is labeled ``other``.
    """
    visits = feed.groupBy("user_id", event_date()).agg(
        F.min(_encode_timestamped_source()).alias("sighting")
    )
    user_window = Window.partitionBy("user_id")
    cohort_keys = ["cohort_date", "source"]
    activity = materialize(
        visits.select(
            F.min("event_date").over(user_window).alias("cohort_date"),
            _decode_source(F.min("sighting").over(user_window)).alias("source"),
            "event_date",
        )
        .groupBy(*cohort_keys, "event_date")
        .agg(F.count("*").alias("retained_users"))
    )
    cohort_spine = (
        activity.filter(F.col("event_date") == F.col("cohort_date"))
        .select(*cohort_keys, F.col("retained_users").alias("cohort_users"))
        .withColumn("last_date", _last_date(activity))
        .withColumn("event_date", F.explode(F.sequence("cohort_date", "last_date")))
    )
    retained = F.zeroifnull("retained_users")
    return cohort_spine.join(activity, [*cohort_keys, "event_date"], "left").select(
        *cohort_keys,
        F.datediff("event_date", "cohort_date").alias("day_number"),
        "cohort_users",
        retained.alias("retained_users"),
        (retained / F.col("cohort_users")).alias("retention"),
    )


def weekly_audience_flows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count new, retained, returned and lost users per log, week and first traffic source.

    A user is lost (churned) in an inactive week that follows an active one. Output ends at each log's last week.
    """
    logs = {"feed": feed, "messenger": messages}
    week = F.col("week_start")
    encoded_source = _encode_timestamped_source().alias("sighting")
    event_week = week_start(utc_date("time")).alias("week_start")
    events = [
        log.select(F.lit(name).alias("log_name"), "user_id", event_week, encoded_source)
        for name, log in logs.items()
    ]
    visits = (
        union_by_name(*events)
        .groupBy("log_name", "user_id", week)
        .agg(F.min("sighting").alias("sighting"))
    )

    user_window = Window.partitionBy("log_name", "user_id")
    prev_visit = F.lag(week).over(user_window.orderBy(week))
    next_visit = F.lead(week).over(user_window.orderBy(week))
    classified = visits.select(
        "log_name",
        _decode_source(F.min("sighting").over(user_window)).alias("source"),
        week,
        F.when(prev_visit.isNull(), "new")
        .when(prev_visit == week - 7, "retained")
        .otherwise("returned")
        .alias("arrival"),
        F.when(~next_visit.eqNullSafe(week + 7), "lost").alias("departure"),
    )
    transitions = {
        True: {"week_start": week, "flow": "arrival"},
        False: {"week_start": week + 7, "flow": "departure"},
    }
    flow_counts = [
        F.count_if(F.col("flow") == flow).alias(f"{flow}_users") for flow in FLOWS
    ]
    last_week = F.max(F.when(F.col("active_users") > 0, week)).over(
        Window.partitionBy("log_name")
    )
    return (
        classified.select(
            "log_name", "source", explode_variants("is_active", transitions)
        )
        .filter(F.isnotnull("flow"))
        .groupBy("log_name", "source", week)
        .agg(F.count_if("is_active").alias("active_users"), *flow_counts)
        .withColumn("is_known", week <= last_week)
        .filter("is_known")
        .drop("is_known")
        .withColumn(
            "churn_rate",
            F.try_divide("lost_users", F.col("retained_users") + F.col("lost_users")),
        )
    )


def _activity_by_cohort(feed: DataFrame) -> DataFrame:
    """Aggregate daily active users, views and likes by first date and whether the user came from ads that day."""
    is_paid = F.bool_or(F.col("source").eqNullSafe("ads")).alias("paid")
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    return (
        feed.groupBy("user_id", event_date())
        .agg(is_paid, *action_counts())
        .withColumns(
            {
                "first_date": F.first("event_date").over(user_window),
                "paid": F.first("paid").over(user_window),
            }
        )
        .groupBy("first_date", "paid", "event_date")
        .agg(F.count("*").alias("active_users"), *sum_columns("views", "likes"))
    )


def campaign_cohort_activity(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compare daily post-campaign activity of acquired users with all others who joined by the campaign's end.

    A user is attributed to a campaign if they first appeared during it and came from ads on that first day.
    """
    activity = materialize(_activity_by_cohort(feed))
    first_date = activity.select(F.min("first_date")).scalar()
    cohort_dates = (
        campaigns.select(
            "campaign_id", "start_date", "end_date", first_date.alias("since")
        )
        .withColumn("last_date", _last_date(activity))
        .filter(F.col("end_date") < F.col("last_date"))
        .withColumn("first_date", F.explode(dates_between("since", "end_date")))
    )
    is_attributed = F.col("paid") & (F.col("first_date") >= F.col("start_date"))
    labeled = activity.join(cohort_dates, "first_date").withColumn(
        "cohort", F.when(is_attributed, "campaign").otherwise("other")
    )
    cohort_keys = ["campaign_id", "cohort"]
    count_cols = ["active_users", "views", "likes"]
    cohort_spine = (
        labeled.filter(F.col("event_date") == F.col("first_date"))
        .groupBy(*cohort_keys, "end_date", "last_date")
        .agg(F.sum("active_users").alias("cohort_users"))
        .withColumn(
            "event_date", F.explode(F.sequence(F.date_add("end_date", 1), "last_date"))
        )
    )
    daily_totals = labeled.groupBy(*cohort_keys, "event_date").agg(
        *sum_columns(*count_cols)
    )
    return (
        cohort_spine.join(daily_totals, [*cohort_keys, "event_date"], "left")
        .fillna(0, count_cols)
        .withColumn("active_share", F.col("active_users") / F.col("cohort_users"))
        .select(
            *cohort_keys,
            "event_date",
            "cohort_users",
            "active_users",
            "active_share",
            "views",
            "likes",
        )
    )
