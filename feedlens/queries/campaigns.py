"""Marketing campaign impact queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import materialize, new_scratch_dir
from feedlens.operators import cohorts, impact, posts, series
from feedlens.operators.filters import filter_slice
from feedlens.operators.slices import SLICE_KEYS
from feedlens.periods import Period
from feedlens.plans.campaigns import FOLLOW_UP_DAYS, run_campaign_impact
from feedlens.queries.dataset import BEFORE_FLASHMOB, FLASHMOB, HISTORY, campaigns, feed

# Last date with available data when the flashmob's lasting effect was assessed.
ASSESSED_THROUGH = date(2024, 5, 1)


def campaign_impact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compare five feed metrics during the flashmob with their pre-campaign baseline."""
    output_dir = new_scratch_dir(spark, "campaign-impact")
    return run_campaign_impact(
        spark, feed(spark, folder), output_dir, BEFORE_FLASHMOB, FLASHMOB
    )


def impact_daily_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative effect of each completed campaign."""
    daily_metrics = impact.finished_campaign_series(
        feed(spark, folder), campaigns(spark, folder)
    )
    return impact.daily_effects(daily_metrics, ["campaign_id", "metric"])


def impact_by_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the flashmob's total effect by OS, source and country."""
    history = series.kpi_history(
        feed(spark, folder), Period(BEFORE_FLASHMOB.start, FLASHMOB.end)
    )
    campaign_series = impact.filter_campaign_periods(history, BEFORE_FLASHMOB, FLASHMOB)
    return impact.total_effects(campaign_series, [*SLICE_KEYS, "metric"])


def lasting_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the three weeks from the flashmob's start with a forecast made the day before it began."""
    history = series.overall_history(
        feed(spark, folder), Period(HISTORY.start, ASSESSED_THROUGH)
    )
    return impact.lasting_effect(
        materialize(history), ["metric"], FLASHMOB, FOLLOW_UP_DAYS
    )


def flashmob_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three new posts by likes for each flashmob."""
    flashmobs = filter_slice(campaigns(spark, folder), kind="flashmob")
    return posts.contest_winners(feed(spark, folder), flashmobs)


def campaign_cohort_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare post-campaign activity between users acquired by each ad campaign and all other users."""
    ad_campaigns = filter_slice(campaigns(spark, folder), kind="ads")
    return cohorts.campaign_cohort_activity(feed(spark, folder), ad_campaigns)
