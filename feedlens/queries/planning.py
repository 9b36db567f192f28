"""Experiment planning and power analysis using data from the baseline week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.lineage import materialize, new_scratch_dir
from feedlens.operators import distributions, power, sampling
from feedlens.operators.experiments import user_totals
from feedlens.operators.filters import filter_period
from feedlens.plans.power_study import enrolled_users, run_power_study
from feedlens.queries.dataset import BASELINE_WEEK, feed

# Candidate group sizes, doubling from 1,000 users to about 1 billion.
GROUP_SIZES = tuple(1_000 * 2**exponent for exponent in range(21))


def _load_baseline_users(spark: SparkSession, folder: str) -> DataFrame:
    return user_totals(filter_period(feed(spark, folder), BASELINE_WEEK))


def _load_enrolled_users(spark: SparkSession, folder: str) -> DataFrame:
    return enrolled_users(feed(spark, folder), BASELINE_WEEK)


def views_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by number of views."""
    return distributions.views_distribution(_load_baseline_users(spark, folder))


def ctr_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count users by CTR in whole-percent bins."""
    return distributions.ctr_distribution(_load_baseline_users(spark, folder))


def weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample users weighted by view count, with a sample size of half the number of viewers."""
    viewers_df = materialize(
        _load_baseline_users(spark, folder).filter(F.col("views") > 0).drop("likes")
    )
    return sampling.weighted_sample(
        viewers_df, "user_id", "views", viewers_df.count() // 2, seed=0
    )


def uplift_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's views before and after applying the planned recommender's expected uplift."""
    return power.apply_uplift(_load_enrolled_users(spark, folder).drop("likes"))


def uplift_views_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected distribution of views per user in the control and test groups."""
    return power.expected_views(_load_enrolled_users(spark, folder))


def power_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the statistical power to detect the recommender's effect with a 50/50 user split."""
    output_dir = new_scratch_dir(spark, "power-study")
    return run_power_study(spark, feed(spark, folder), output_dir, BASELINE_WEEK)


def power_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistical power for each candidate group size."""
    return power.power_curve(_load_enrolled_users(spark, folder), GROUP_SIZES)


def sample_size_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the minimum required group size for three view thresholds and three power targets."""
    users_df = _load_enrolled_users(spark, folder)
    return power.sample_size_search(
        users_df, thresholds=(10, 30, 50), target_percents=(80, 90, 95)
    )


def empirical_power(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate statistical power from 20,000 random splits of the observed users, for three view thresholds."""
    return power.empirical_power(
        _load_enrolled_users(spark, folder), thresholds=(1, 10, 50)
    )
