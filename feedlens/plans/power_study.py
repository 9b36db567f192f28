"""Power analysis for a planned experiment, based on historical user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.statistics import SIGNIFICANCE_LEVEL
from feedlens.operators.distributions import ctr_distribution, views_distribution
from feedlens.operators.experiments import user_totals
from feedlens.operators.filters import filter_period
from feedlens.operators.power import Uplift, even_split_power
from feedlens.periods import Period
from feedlens.sources.logs import Source, read_feed
from feedlens.sources.tables import deliver, write_results


def enrolled_users(feed: DataFrame, period: Period) -> DataFrame:
    """Count views and likes per user in the period, using only rows assigned to an experiment group."""
    return user_totals(filter_period(feed, period).filter(F.isnotnull("exp_group")))


def run_power_study(
    spark: SparkSession,
    feed: Source,
    output: str,
    period: Period,
    uplift: Uplift = Uplift(),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Estimate the statistical power of a 50/50 user split to detect the given uplift in likes.

    Writes ``users``, ``views_distribution``, ``ctr_distribution`` and ``power`` (also returned).
    """
    users = deliver(enrolled_users(read_feed(spark, feed), period), output, "users")
    return write_results(
        output,
        views_distribution=views_distribution(users),
        ctr_distribution=ctr_distribution(users),
        power=even_split_power(users, uplift, significance),
    )["power"]
