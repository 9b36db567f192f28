"""Experiment units and the per-user metrics derived from them.

A unit is a user within one group of one experiment. A user seen in both groups is two units, and
a feed row counts in every experiment whose date range and groups it matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date
from feedlens.functions.events import action_counts, ctr, pooled_ctr
from feedlens.functions.hashing import stable_bucket
from feedlens.lineage import materialize
from feedlens.operators.filters import filter_period
from feedlens.operators.frames import explode_variants, create_local_df
from feedlens.operators.joins import join_periods, with_group_aggregates
from feedlens.operators.ranking import exact_median
from feedlens.operators.significance import ARM_FLAGS, ARMS, in_arm
from feedlens.periods import Period

EXPERIMENT_KEYS = ("experiment_id",)
GROUP_KEYS = ("experiment_id", "exp_group")
UNIT_KEYS = (*GROUP_KEYS, *ARM_FLAGS, "user_id")

# Weight of the group CTR prior in the smoothed CTR, as a number of pseudo-views.
PRIOR_VIEWS = 5
NUM_BUCKETS = 50


@dataclass(frozen=True)
class Experiments:
    """The experiments to analyse, with the count and date span that bound every per-experiment table."""

    table: DataFrame
    count: int
    span: Period | None

    @classmethod
    def from_table(cls, table: DataFrame) -> Experiments:
        """Create experiments from rows with an id, an inclusive date range, and control and test groups."""
        count, min_date, max_date = table.agg(
            F.count("*"), F.min("start_date"), F.max("end_date")
        ).first()
        span = Period(min_date, max(min_date, max_date)) if count else None
        experiments_df = table.select(
            "experiment_id", "start_date", "end_date", "control_group", "test_group"
        )
        # Filter explicitly: Spark infers this for only some uses of the table, which would prevent scan reuse.
        return cls(experiments_df.filter(F.isnotnull("experiment_id")), count, span)

    @classmethod
    def of_pairs(
        cls, spark: SparkSession, period: Period, pairs: Sequence[tuple[int, int]]
    ) -> Experiments:
        """Create one experiment per ``(control, test)`` pair over the same period, numbered from 1."""
        table = create_local_df(
            spark,
            [
                (experiment_id, period.start, period.end, *pair)
                for experiment_id, pair in enumerate(pairs, 1)
            ],
            "experiment_id bigint, start_date date, end_date date, control_group int, test_group int",
        )
        return cls(table, len(pairs), period)

    def enrolled(self, feed: DataFrame) -> DataFrame:
        """Return each feed row once per matching experiment, with its arm flags."""
        group = F.col("exp_group")
        groups_df = self.table.withColumn(
            "exp_group",
            F.explode(F.array_distinct(F.array("control_group", "test_group"))),
        ).withColumns({f"is_{arm}": group == F.col(f"{arm}_group") for arm in ARMS})
        events_df = filter_period(feed, self.span).withColumn(
            "event_date", event_date()
        )
        return join_periods(events_df, groups_df, ["exp_group"], len(ARMS) * self.count)

    def complete(
        self, results: DataFrame, counts: Sequence[str], **grid: Column
    ) -> DataFrame:
        """Return a row per experiment and ``grid`` generator value, filling missing ``counts`` with 0."""
        spine_df = self.table.select(
            *EXPERIMENT_KEYS, *[value.alias(name) for name, value in grid.items()]
        )
        return spine_df.join(results, spine_df.columns, "left").fillna(0, list(counts))


def user_totals(feed: DataFrame) -> DataFrame:
    """Count ``views`` and ``likes`` for every user in the feed, regardless of action type."""
    return feed.groupBy("user_id").agg(*action_counts())


def experiment_units(feed: DataFrame, experiments: Experiments) -> DataFrame:
    """Compute views, likes and CTR per unit, the base table for all statistical tests."""
    return (
        experiments.enrolled(feed)
        .groupBy(*UNIT_KEYS)
        .agg(*action_counts())
        .withColumn("ctr", ctr())
    )


def arm_sizes() -> list[Column]:
    """Return the ``control_users`` and ``test_users`` aggregates."""
    return [F.count_if(f"is_{arm}").alias(f"{arm}_users") for arm in ARMS]


def arm_ctrs() -> list[Column]:
    """Return the ``control_ctr`` and ``test_ctr`` aggregates: total likes over total views per arm."""
    return [
        F.try_divide(F.sum(in_arm(arm, "likes")), F.sum(in_arm(arm, "views"))).alias(
            f"{arm}_ctr"
        )
        for arm in ARMS
    ]


def with_adjusted_metrics(
    units: DataFrame, experiments: Experiments, prior_views: float = PRIOR_VIEWS
) -> DataFrame:
    """Add smoothed and linearized CTR metrics to reduce noise, and the pooled CTRs they are based on.

    ``smoothed_ctr`` shrinks a unit's CTR towards its own group's ``group_ctr``, so users with few
    views carry less weight. ``linear_likes`` is the unit's likes minus those that ``control_ctr``
    predicts from its views, which turns the ratio into an additive metric.

    Both are computed over a common denominator, so equal fractions give equal doubles and a
    constant group is detected as having zero variance.
    """
    arm_totals = [
        F.sum(in_arm(arm, metric)).cast("double").alias(f"_{arm}_{metric}")
        for arm in ARMS
        for metric in ("likes", "views")
    ]
    likes, views = F.col("likes"), F.col("views")
    control_likes = F.col("_control_likes")
    control_views = F.col("_control_views")
    group_likes = F.when(F.col("is_control"), control_likes).otherwise(
        F.col("_test_likes")
    )
    group_views = F.when(F.col("is_control"), control_views).otherwise(
        F.col("_test_views")
    )
    smoothed_ctr = F.try_divide(
        likes * group_views + prior_views * group_likes,
        (views + prior_views) * group_views,
    )
    return with_group_aggregates(
        units, EXPERIMENT_KEYS, *arm_totals, max_groups=experiments.count
    ).select(
        *units.columns,
        F.try_divide(group_likes, group_views).alias("group_ctr"),
        smoothed_ctr.alias("smoothed_ctr"),
        F.try_divide(control_likes, control_views).alias("control_ctr"),
        F.try_divide(
            likes * control_views - control_likes * views, control_views
        ).alias("linear_likes"),
    )


def bucket_ctr(
    feed: DataFrame, experiments: Experiments, num_buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Compute the pooled CTR per group and hash bucket directly from the feed.

    This needs no per-user aggregation, so very little data is shuffled.
    """
    bucket = stable_bucket("user_id", num_buckets).alias("bucket")
    totals_df = (
        experiments.enrolled(feed)
        .groupBy(*GROUP_KEYS, *ARM_FLAGS, bucket)
        .agg(*action_counts())
    )
    return totals_df.withColumn("bucket_ctr", ctr())


def unit_buckets(units: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute ``bucket_ctr`` and the number of ``users`` per bucket from a unit table."""
    bucket = stable_bucket("user_id", num_buckets).alias("bucket")
    return (
        units.groupBy(*GROUP_KEYS, *ARM_FLAGS, bucket)
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
        .withColumn("bucket_ctr", ctr())
    )


def explode_arms(units: DataFrame) -> DataFrame:
    """Replace the arm flags with the ``arm`` name. A group compared with itself appears in both arms."""
    arms = explode_variants("arm", {arm: {"_member": f"is_{arm}"} for arm in ARMS})
    return units.select("*", arms).filter("_member").drop("_member", *ARM_FLAGS)


def group_summary(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Compute user counts, totals, and pooled, mean and median CTR for both arms of every experiment."""
    keys = [*EXPERIMENT_KEYS, "arm"]
    users = F.col("users")
    counts_df = materialize(
        explode_arms(units)
        .groupBy(*keys, "ctr")
        .agg(F.count("*").alias("users"), *sum_columns("views", "likes"))
    )
    users_with_ctr = F.sum(F.when(F.isnotnull("ctr"), users))
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum(users).alias("users"),
        users_with_ctr.alias("users_with_ctr"),
        *sum_columns("views", "likes"),
        pooled_ctr().alias("pooled_ctr"),
        (F.sum(F.col("ctr") * users) / users_with_ctr).alias("mean_ctr"),
    )
    medians_df = exact_median(counts_df, "ctr", "users", keys).withColumnRenamed(
        "median", "median_ctr"
    )
    arms = explode_variants("arm", {arm: {"exp_group": f"{arm}_group"} for arm in ARMS})
    return (
        experiments.table.select(*EXPERIMENT_KEYS, arms)
        .join(totals_df, keys, "left")
        .join(medians_df, keys, "left")
        .fillna(0, ["users", "users_with_ctr", "views", "likes"])
    )
