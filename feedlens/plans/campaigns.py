"""Job that measures a marketing campaign's impact on feed metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import materialize
from feedlens.operators import impact
from feedlens.operators.filters import filter_period
from feedlens.operators.frames import date_span
from feedlens.operators.series import daily_metrics, densify_daily_metrics
from feedlens.operators.slices import ALL
from feedlens.periods import DAY, Period
from feedlens.sources.logs import Source, read_feed
from feedlens.sources.tables import write_results

FOLLOW_UP_DAYS = 21


def run_campaign_impact(
    spark: SparkSession,
    feed: Source,
    output: str,
    before: Period,
    during: Period,
    follow_days: int = FOLLOW_UP_DAYS,
) -> DataFrame:
    """Compare five daily feed metrics during a campaign with their pre-campaign baseline.

    Writes ``average_effects`` (also returned), ``daily_effects`` with cumulative sums, and
    ``lasting_effect``, which compares the first ``follow_days`` days from the campaign start with a
    seasonal forecast trained on all earlier days.
    """
    analysis_period = Period(before.start, during.end)
    scan_period = analysis_period.joined(
        Period(date.min, during.start + (follow_days - 1) * DAY)
    )
    daily_df = materialize(
        daily_metrics(
            filter_period(read_feed(spark, feed), scan_period), dimensions=[ALL]
        )
    )
    # Outside the analysis period, dates beyond the log's date range are treated as missing, not zero-filled.
    series = densify_daily_metrics(
        daily_df, analysis_period.joined(date_span(daily_df) or analysis_period)
    )
    campaign_series = impact.filter_campaign_periods(series, before, during)
    series_keys = ["metric"]
    return write_results(
        output,
        average_effects=impact.average_effects(campaign_series, series_keys),
        daily_effects=impact.daily_effects(campaign_series, series_keys),
        lasting_effect=impact.lasting_effect(series, series_keys, during, follow_days),
    )["average_effects"]
