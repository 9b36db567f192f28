"""Estimate a campaign's causal impact on a metric against a counterfactual.

The counterfactual is a local-level model: a slowly drifting level plus observation noise, fitted on
the days just before the campaign. Its Kalman filter is a fold over those few values and runs as a
column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import event_date
from feedlens.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    critical_z,
    normal_tail,
    variance,
)
from feedlens.lineage import materialize
from feedlens.operators.damped_trend import DampedTrend
from feedlens.operators.filters import filter_dates
from feedlens.operators.forecasting import forecast
from feedlens.operators.frames import melt
from feedlens.operators.joins import join_groups
from feedlens.operators.series import COUNT_METRICS, daily_metrics
from feedlens.operators.slices import ALL
from feedlens.periods import Period

TRAINING_DAYS = 11

# Variance of the level's daily drift, as a fraction of the observation noise variance.
LEVEL_DRIFT = 1e-4

# Half-width of the daily 95% prediction interval, in standard deviations.
BAND_Z_SCORE = 1.96

# Anchor the counterfactual forecast to the last 14 days before the campaign.
PRE_CAMPAIGN_MODEL = DampedTrend(recent_days=14)


def _training_values() -> Column:
    return F.when(F.col("event_date") < F.col("start_date"), F.col("value"))


def _training_days() -> Column:
    return F.when(_training_values().isNotNull(), F.struct("event_date", "value"))


def _fit_local_level(observations: Column) -> Column:
    """Run a Kalman filter over dated values and return the final ``level`` and its variance relative to the noise."""

    def update(state: Column, observation: Column) -> Column:
        prior_variance = state["doubt"] + LEVEL_DRIFT
        gain = F.coalesce(prior_variance / (prior_variance + 1), F.lit(1.0))
        level = state["level"] + gain * (observation["value"] - state["level"])
        return F.struct(level.alias("level"), gain.alias("doubt"))

    initial_state = F.struct(
        F.lit(0.0).alias("level"), F.lit(None).cast("double").alias("doubt")
    )
    return F.aggregate(
        F.sort_array(observations),
        initial_state,
        update,
        lambda s: F.when(s["doubt"] > 0, s),
    )


def filter_campaign_periods(
    series: DataFrame, training: Period, campaign: Period
) -> DataFrame:
    """Filter each series to the training and campaign periods and add the campaign's ``start_date``."""
    if training.end >= campaign.start:
        raise ValueError("the training period must end before the campaign starts")
    date_col = F.col("event_date")
    in_periods = date_col.between(training.start, training.end) | date_col.between(
        campaign.start, campaign.end
    )
    return series.filter(in_periods).withColumn("start_date", F.lit(campaign.start))


def daily_effects(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare actual and predicted ``value`` per campaign day, with a 95% interval and cumulative effect.

    Each series contains its training days, then its campaign days from ``start_date`` on. Null values
    are skipped.
    """
    series_window = Window.partitionBy(*by)
    fitted_df = series.withColumns(
        {
            "_days": F.collect_list(_training_days()).over(series_window),
            "_noise": F.var_samp(_training_values()).over(series_window),
        }
    ).withColumn("_state", _fit_local_level(F.col("_days")))
    horizon = F.datediff("event_date", "start_date") + 1
    predicted = F.col("_state.level")
    margin = BAND_Z_SCORE * F.sqrt(
        F.col("_noise") * (F.col("_state.doubt") + horizon * LEVEL_DRIFT + 1)
    )
    effect = F.col("value") - predicted
    return fitted_df.filter(horizon > 0).select(
        *by,
        "event_date",
        F.col("value").alias("actual"),
        predicted.alias("predicted"),
        (predicted - margin).alias("lower"),
        (predicted + margin).alias("upper"),
        effect.alias("effect"),
        F.sum(effect)
        .over(series_window.orderBy("event_date"))
        .alias("cumulative_effect"),
    )


def _fit_campaign_model(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each series' campaign ``days``, predicted ``level`` and standard error of the campaign total."""
    in_campaign = F.col("event_date") >= F.col("start_date")
    fitted_df = series.groupBy(*by).agg(
        _fit_local_level(F.collect_list(_training_days())).alias("_state"),
        variance(_training_values()).alias("_noise"),
        F.count_if(in_campaign).alias("days"),
        F.avg(_training_values()).alias("pre_avg"),
        F.avg(F.when(in_campaign, F.col("value"))).alias("actual_avg"),
        F.sum(F.when(in_campaign, F.col("value"))).alias("actual"),
    )
    days = F.col("days")
    drift_variance = LEVEL_DRIFT * days * (days + 1) * (2 * days + 1) / 6
    std_error = F.sqrt(
        F.col("_noise") * (days * days * F.col("_state.doubt") + drift_variance + days)
    )
    return fitted_df.withColumns(
        {"level": F.col("_state.level"), "std_error": std_error}
    )


def total_effects(series: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare the actual and predicted campaign totals, with a one-sided p-value."""
    actual = F.col("actual")
    predicted = F.col("days") * F.col("level")
    return _fit_campaign_model(series, by).select(
        *by,
        actual,
        predicted.alias("predicted"),
        "std_error",
        (F.try_divide(actual, predicted) - 1).alias("rel_effect"),
        normal_tail(F.try_divide(F.abs(actual - predicted), "std_error")).alias(
            "p_value"
        ),
    )


def average_effects(
    series: DataFrame, by: Sequence[str], significance: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare the actual and predicted daily mean over the campaign, with a prediction interval.

    ``p_value`` is below half the significance level exactly when the actual mean lies outside the
    interval. If the training values have zero variance, any other mean gets a p-value of 0.
    """
    level = F.col("level")
    std_error = F.try_divide("std_error", "days")
    effect = F.col("actual_avg") - level
    margin = critical_z(significance) * std_error
    p_value = normal_tail(F.try_divide(F.abs(effect), std_error))
    return _fit_campaign_model(series, by).select(
        *by,
        "pre_avg",
        "actual_avg",
        level.alias("predicted_avg"),
        (level - margin).alias("lower"),
        (level + margin).alias("upper"),
        effect.alias("abs_effect"),
        F.try_divide(effect, level).alias("rel_effect"),
        F.when((std_error == 0) & (effect != 0), 0.0)
        .otherwise(p_value)
        .alias("p_value"),
    )


def finished_campaign_series(
    feed: DataFrame, campaigns: DataFrame, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Compute the feed's daily count metrics before and during every completed campaign.

    Only those dates are aggregated. Collecting them brings at most one row per day to the driver.
    """
    last_date = feed.select(F.max("time").alias("time")).select(event_date()).scalar()
    spine_df = materialize(
        campaigns.filter(
            F.col("end_date").between(F.col("start_date"), last_date)
        ).select(
            "campaign_id",
            "start_date",
            F.explode(
                F.sequence(F.date_sub("start_date", training_days), "end_date")
            ).alias("event_date"),
        )
    )
    dates = [
        row.event_date for row in spine_df.select("event_date").distinct().collect()
    ]
    metrics_df = spine_df.join(
        daily_metrics(filter_dates(feed, dates), COUNT_METRICS, [ALL]),
        "event_date",
        "left",
    )
    return melt(
        metrics_df.fillna(0, list(COUNT_METRICS)), spine_df.columns, COUNT_METRICS
    )


def lasting_effect(
    series: DataFrame, by: Sequence[str], campaign: Period, horizon: int
) -> DataFrame:
    """Compare each day from the campaign's start with a forecast fitted on pre-campaign data.

    ``verdict`` is ``below``, ``inside`` or ``above`` the prediction interval, and null past the end
    of the series. ``series`` is read twice.
    """
    date_col = F.col("event_date")
    actual = F.col("actual")
    forecast_df = forecast(
        series.filter(date_col < F.lit(campaign.start)),
        by,
        horizon,
        model=PRE_CAMPAIGN_MODEL,
    )
    actual_df = series.select(*by, date_col, F.col("value").alias("actual"))
    verdict = (
        F.when(actual < F.col("lower"), "below")
        .when(actual > F.col("upper"), "above")
        .when(actual.between(F.col("lower"), F.col("upper")), "inside")
    )
    return join_groups(forecast_df, actual_df, [*by, "event_date"], "left").select(
        *by,
        date_col,
        F.when(date_col <= F.lit(campaign.end), "during")
        .otherwise("after")
        .alias("phase"),
        actual,
        "forecast",
        "lower",
        "upper",
        verdict.alias("verdict"),
    )
