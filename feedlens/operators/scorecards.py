"""Significance tests for every experiment at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date
from feedlens.functions.events import action_counts, ctr, one_if
from feedlens.functions.statistics import SIGNIFICANCE_LEVEL, normal_tail
from feedlens.operators.distributions import histogram
from feedlens.operators.experiments import (
    EXPERIMENT_KEYS,
    UNIT_KEYS,
    Experiments,
    arm_ctrs,
    arm_sizes,
    unit_buckets,
    with_adjusted_metrics,
)
from feedlens.operators.filters import filter_period
from feedlens.operators.frames import explode_literals, melt
from feedlens.operators.joins import with_group_aggregates
from feedlens.operators.significance import (
    ARM_FLAGS,
    ARMS,
    in_arm,
    mann_whitney,
    welch_from_moments,
    welch_test,
)
from feedlens.operators.slices import SLICE_KEYS, slice_totals

RAW_METRICS = ("views", "likes", "ctr")
ALL_METRICS = (*RAW_METRICS, "smoothed_ctr", "linear_likes")
SEGMENTS = ("os", "source", "country", "gender")
SAMPLE_SIZES = ("n_control", "n_test")
ARM_SIZES = ("control_users", "test_users")

# A variance below this fraction of the sums it was derived from is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-15


def welch_scorecard(
    units: DataFrame, experiments: Experiments, metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Run Welch's t-test for each experiment and per-user metric."""
    long_df = melt(
        with_adjusted_metrics(units, experiments),
        [*EXPERIMENT_KEYS, *ARM_FLAGS],
        metrics,
    )
    keys = [*EXPERIMENT_KEYS, "metric"]
    results = welch_test(long_df, "value", keys).select(
        *keys, *SAMPLE_SIZES, "mean_diff", "t", "df", "p"
    )
    return experiments.complete(results, SAMPLE_SIZES, metric=explode_literals(metrics))


def mann_whitney_scorecard(
    units: DataFrame, experiments: Experiments, metrics: Sequence[str] = RAW_METRICS
) -> DataFrame:
    """Run the Mann-Whitney U test for each experiment and per-user metric."""
    long_df = melt(units, [*EXPERIMENT_KEYS, *ARM_FLAGS], metrics)
    results = mann_whitney(long_df, "value", [*EXPERIMENT_KEYS, "metric"])
    return experiments.complete(results, SAMPLE_SIZES, metric=explode_literals(metrics))


def ctr_scorecard(units: DataFrame) -> DataFrame:
    """Compute arm sizes, pooled CTRs and a t-test on per-user CTR for each experiment that has units."""
    results = welch_test(
        units, "ctr", EXPERIMENT_KEYS, beside=[*arm_sizes(), *arm_ctrs()]
    )
    return results.select(
        *EXPERIMENT_KEYS, *ARM_SIZES, "control_ctr", "test_ctr", "t", "p"
    )


def ctr_scorecard_from_cells(cells: DataFrame, max_experiments: int) -> DataFrame:
    """Compute ``ctr_scorecard`` from counts of ``users`` per experiment, arm flags, ``views`` and ``likes``."""
    users = F.col("users")

    def weighted_sum(arm: str, value: Column) -> Column:
        return F.sum(in_arm(arm, users * value))

    means, arm_stats = [], []
    for arm in ARMS:
        viewer_count = weighted_sum(arm, one_if(F.col("views") > 0))
        has_variance = (F.min(in_arm(arm, ctr())) < F.max(in_arm(arm, ctr()))).cast(
            "int"
        )
        sum_of_squares = weighted_sum(arm, (ctr() - F.col(f"{arm}_mean")) ** 2)
        means.append(
            F.try_divide(weighted_sum(arm, ctr()), viewer_count).alias(f"{arm}_mean")
        )
        arm_stats += [
            viewer_count.alias(f"n_{arm}"),
            F.max(f"{arm}_mean").alias(f"{arm}_mean"),
            F.try_divide(sum_of_squares * has_variance, viewer_count - 1).alias(
                f"{arm}_var"
            ),
            F.zeroifnull(weighted_sum(arm, F.lit(1))).alias(f"{arm}_users"),
            F.try_divide(
                weighted_sum(arm, F.col("likes")), weighted_sum(arm, F.col("views"))
            ).alias(f"{arm}_ctr"),
        ]
    cells_with_means = with_group_aggregates(
        cells, EXPERIMENT_KEYS, *means, max_groups=max_experiments
    )
    results = welch_from_moments(
        cells_with_means.groupBy(*EXPERIMENT_KEYS).agg(*arm_stats)
    )
    return results.select(
        *EXPERIMENT_KEYS, *ARM_SIZES, "control_ctr", "test_ctr", "t", "p"
    )


def bucket_tests(buckets: DataFrame, experiments: Experiments) -> DataFrame:
    """Run Welch and Mann-Whitney tests on bucket CTRs, which are close to normal even when per-user CTR is not."""
    welch = welch_test(buckets, "bucket_ctr", EXPERIMENT_KEYS).select(
        *EXPERIMENT_KEYS,
        *[F.col(f"n_{arm}").cast("int").alias(f"{arm}_buckets") for arm in ARMS],
        "t",
        F.col("p").alias("welch_p"),
    )
    rank_sum = _select_p_value(
        mann_whitney(buckets, "bucket_ctr", EXPERIMENT_KEYS), "mann_p"
    )
    return experiments.complete(welch, ["control_buckets", "test_buckets"]).join(
        rank_sum, list(EXPERIMENT_KEYS), "left"
    )


def _select_p_value(results: DataFrame, alias: str) -> DataFrame:
    return results.select(*EXPERIMENT_KEYS, F.col("p").alias(alias))


def method_comparison(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Compare the p-values of five tests for a CTR change, alongside arm sizes and pooled CTRs."""
    raw = ctr_scorecard(units).drop("t").withColumnRenamed("p", "ttest")
    smoothed = welch_test(
        with_adjusted_metrics(units, experiments), "smoothed_ctr", EXPERIMENT_KEYS
    )
    bucketed = bucket_tests(unit_buckets(units), experiments).select(
        *EXPERIMENT_KEYS,
        F.col("welch_p").alias("buc_ttest"),
        F.col("mann_p").alias("buc_mann"),
    )
    join_keys = list(EXPERIMENT_KEYS)
    return (
        experiments.complete(raw, ARM_SIZES)
        .join(
            _select_p_value(mann_whitney(units, "ctr", EXPERIMENT_KEYS), "mann"),
            join_keys,
            "left",
        )
        .join(_select_p_value(smoothed, "smoothed_ttest"), join_keys, "left")
        .join(bucketed, join_keys, "left")
    )


def linearization_comparison(units: DataFrame, experiments: Experiments) -> DataFrame:
    """Run t-tests on linearized likes and raw CTR to compare their sensitivity."""
    raw = (
        ctr_scorecard(units)
        .drop("test_ctr")
        .withColumnsRenamed({"t": "ctr_t", "p": "ctr_p"})
    )
    linearized = welch_test(
        with_adjusted_metrics(units, experiments), "linear_likes", EXPERIMENT_KEYS
    )
    return experiments.complete(raw, ARM_SIZES).join(
        linearized.select(
            *EXPERIMENT_KEYS, F.col("t").alias("linear_t"), F.col("p").alias("linear_p")
        ),
        list(EXPERIMENT_KEYS),
        "left",
    )


def metric_histograms(
    units: DataFrame, experiments: Experiments, metrics: Sequence[str], bins: int = 100
) -> DataFrame:
    """Build histograms of per-user metrics, with bin edges shared by each experiment's two groups."""
    long_df = melt(with_adjusted_metrics(units, experiments), UNIT_KEYS, metrics)
    num_histograms = experiments.count * len(metrics)
    bin_counts = histogram(
        long_df,
        "value",
        [*EXPERIMENT_KEYS, "metric"],
        ["exp_group"],
        bins,
        num_histograms,
    )
    return bin_counts.withColumnRenamed("count", "users")


def _participants(feed: DataFrame, experiments: Experiments) -> DataFrame:
    """Return one row per experiment and user, with arm membership flags and the experiment's dates."""
    arm_flags = [F.bool_or(flag).alias(flag) for flag in ARM_FLAGS]
    date_bounds = F.min("start_date").alias("start"), F.max("end_date").alias("end")
    return (
        experiments.enrolled(feed)
        .groupBy(*EXPERIMENT_KEYS, "user_id")
        .agg(*arm_flags, *date_bounds)
    )


def split_balance(
    feed: DataFrame, experiments: Experiments, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test each experiment for sample ratio mismatch against a 50/50 split, and count users seen in both arms."""
    overlap_count = F.count_if(F.col("is_control") & F.col("is_test")).alias(
        "both_users"
    )
    sizes = (
        _participants(feed, experiments)
        .groupBy(*EXPERIMENT_KEYS)
        .agg(*arm_sizes(), overlap_count)
    )
    control_users = F.col("control_users")
    test_users = F.col("test_users")
    return (
        experiments.complete(sizes, [*ARM_SIZES, "both_users"])
        .withColumn(
            "z",
            F.try_divide(
                control_users - test_users, F.sqrt(control_users + test_users)
            ),
        )
        .withColumn("p", 2 * normal_tail(F.abs("z")))
        .withColumn("is_unbalanced", F.coalesce(F.col("p") < alpha, F.lit(False)))
    )


def segment_effects(
    feed: DataFrame, experiments: Experiments, dimensions: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Run a t-test on CTR within each segment, without correcting for multiple testing.

    A unit's CTR in a segment uses only its rows with that attribute value.
    """
    units = slice_totals(
        experiments.enrolled(feed), UNIT_KEYS, dimensions, action_counts()
    )
    keys = [*EXPERIMENT_KEYS, *SLICE_KEYS]
    return welch_test(units.filter(F.col("views") > 0), ctr(), keys).select(
        *keys, *SAMPLE_SIZES, "control_mean", "test_mean", "t", "p"
    )


def messenger_guardrail(
    feed: DataFrame, messages: DataFrame, experiments: Experiments
) -> DataFrame:
    """Run a t-test on the number of messages each user sent during a feed experiment."""
    daily_sent = (
        filter_period(messages, experiments.span)
        .groupBy(F.col("user_id").alias("sender"), event_date())
        .agg(F.count("receiver_id").alias("sent"))
    )
    join_condition = [
        F.col("sender") == F.col("user_id"),
        F.col("event_date").between(F.col("start"), F.col("end")),
    ]
    users = (
        _participants(feed, experiments)
        .join(daily_sent, join_condition, "left")
        .groupBy(*EXPERIMENT_KEYS, "user_id", *ARM_FLAGS)
        .agg(F.zeroifnull(F.sum("sent")).alias("messages"))
    )
    results = welch_test(users, "messages", EXPERIMENT_KEYS, beside=arm_sizes())
    return experiments.complete(
        results.select(
            *EXPERIMENT_KEYS, *ARM_SIZES, "control_mean", "test_mean", "t", "p"
        ),
        ARM_SIZES,
    )


def _cumulative_sums(feed: DataFrame, experiments: Experiments) -> DataFrame:
    """Compute cumulative unit counts and sums of unit totals and their products per experiment, date and arm.

    On each active day, a unit contributes the change in its running totals and their products, so
    inactive days need no rows. Decimals keep the products exact.
    """
    unit_days = (
        experiments.enrolled(feed)
        .groupBy(*UNIT_KEYS, "event_date")
        .agg(*action_counts())
    )
    unit_window = Window.partitionBy(*UNIT_KEYS).orderBy("event_date")
    views, likes = (
        F.sum(name).over(unit_window).cast("decimal(15,0)")
        for name in ("views", "likes")
    )
    prev_views = views - F.col("views")
    prev_likes = likes - F.col("likes")
    deltas = {
        "users": one_if(F.row_number().over(unit_window) == 1),
        "views": F.col("views"),
        "likes": F.col("likes"),
        "views_views": views * views - prev_views * prev_views,
        "views_likes": views * likes - prev_views * prev_likes,
        "likes_likes": likes * likes - prev_likes * prev_likes,
    }
    arm_deltas = {f"{arm}_{name}": in_arm(arm, name) for arm in ARMS for name in deltas}
    daily_deltas = (
        unit_days.withColumns(deltas)
        .withColumns(arm_deltas)
        .groupBy(*EXPERIMENT_KEYS, "event_date")
        .agg(*sum_columns(*arm_deltas))
    )
    experiment_window = Window.partitionBy(*EXPERIMENT_KEYS).orderBy("event_date")
    return daily_deltas.withColumns(
        {name: F.zeroifnull(F.sum(name).over(experiment_window)) for name in arm_deltas}
    )


def _linear_moments(arm: str, control_ctr: Column) -> dict[str, Column]:
    """Compute the count, mean and variance of ``likes - control_ctr * views`` from an arm's cumulative sums."""
    n = F.col(f"{arm}_users")

    def scaled_covariance(left: str, right: str) -> Column:
        product_of_sums = F.col(f"{arm}_{left}").cast("decimal(18,0)") * F.col(
            f"{arm}_{right}"
        )
        return (n * F.col(f"{arm}_{left}_{right}") - product_of_sums).cast("double")

    var_terms = scaled_covariance(
        "likes", "likes"
    ) + control_ctr * control_ctr * scaled_covariance("views", "views")
    scaled_var = var_terms - 2 * control_ctr * scaled_covariance("views", "likes")
    clamped_var = F.when(scaled_var <= ROUNDING_TOLERANCE * var_terms, 0.0).otherwise(
        scaled_var
    )
    return {
        f"n_{arm}": n,
        f"{arm}_mean": F.try_divide(
            F.col(f"{arm}_likes") - control_ctr * F.col(f"{arm}_views"), n
        ),
        f"{arm}_var": F.try_divide(clamped_var, n.cast("double") * (n - 1)),
    }


def daily_progress(feed: DataFrame, experiments: Experiments) -> DataFrame:
    """Run a t-test on cumulative linearized likes as of the end of each day of each experiment."""
    ctrs = {f"{arm}_ctr": F.try_divide(f"{arm}_likes", f"{arm}_views") for arm in ARMS}
    control_ctr = F.col("control_ctr")
    moments = (
        _cumulative_sums(feed, experiments)
        .withColumns(ctrs)
        .withColumns(
            _linear_moments("control", control_ctr)
            | _linear_moments("test", control_ctr)
        )
    )
    return welch_from_moments(moments).select(
        *EXPERIMENT_KEYS, "event_date", *ARM_SIZES, *ctrs, "t", "p"
    )
