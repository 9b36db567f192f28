"""Queries for daily feed time series, forecasts and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.dates import event_date
from feedlens.functions.events import PLATFORMS
from feedlens.lineage import materialize, new_scratch_dir
from feedlens.operators import forecasting, series
from feedlens.operators.damped_trend import DampedTrend
from feedlens.operators.forecasting import HORIZON, Folds
from feedlens.operators.frames import date_span
from feedlens.operators.scoring import forecast_scores
from feedlens.operators.slices import ALL, FEED_DIMENSIONS, SLICE_KEYS, slice_totals
from feedlens.periods import DAY, Period
from feedlens.plans import forecasts as jobs
from feedlens.queries.dataset import FLASHMOB, HISTORY, campaigns, feed

REFERENCE_MODEL = DampedTrend(plain_line=True, max_shift=None)


def _load_slice_dau(spark: SparkSession, folder: str) -> DataFrame:
    return series.slice_history(feed(spark, folder), HISTORY, ["dau"])


def metric_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build gap-filled daily time series of five metrics for each slice."""
    return series.metric_series(feed(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each slice's date coverage and gaps for forecasting and backtesting."""
    events_df = feed(spark, folder).withColumn("event_date", event_date())
    daily_counts_df = slice_totals(
        events_df, ["event_date"], FEED_DIMENSIONS, [F.count("*").alias("events")]
    )
    return series.series_coverage(
        daily_counts_df, SLICE_KEYS, Folds().min_train, HORIZON
    )


def regressor_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Extend each slice's DAU series with four weeks of future dates and flag past and planned campaigns."""
    dau_df = materialize(series.daily_metrics(feed(spark, folder), ["dau"]))
    history_period = date_span(dau_df) or HISTORY
    extended_df = series.future_frame(
        dau_df, SLICE_KEYS, ["dau"], history_period.end, HORIZON
    )
    extended_period = Period(history_period.start, history_period.end + HORIZON * DAY)
    return series.with_campaign_flags(
        extended_df, campaigns(spark, folder), extended_period
    )


def slice_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast four metrics per slice four weeks ahead and include their trailing four-week means."""
    history_df = series.slice_history(feed(spark, folder), HISTORY)
    keys = [*SLICE_KEYS, "metric"]
    return forecasting.forecast(history_df, keys).select(
        *keys, "event_date", "recent_mean", "forecast", "lower", "upper"
    )


def campaign_regressor_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each platform's load four weeks ahead, with and without the planned campaigns."""
    history_df = series.platform_history(feed(spark, folder), HISTORY)
    return forecasting.forecast_with_campaigns(
        history_df, ["os", "metric"], campaigns(spark, folder), HISTORY
    )


def damped_trend_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the one-step-ahead error of 18 parameter sets on each slice's DAU."""
    return forecasting.grid_search(
        _load_slice_dau(spark, folder), SLICE_KEYS, REFERENCE_MODEL
    )


def averaged_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each slice's DAU four weeks ahead with a likelihood-weighted average of the 18 grid search models."""
    forecast_df = forecasting.forecast(
        _load_slice_dau(spark, folder), SLICE_KEYS, model=REFERENCE_MODEL
    )
    return forecast_df.select(*SLICE_KEYS, "event_date", "forecast")


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each backtest fold's predictions for four metrics, per platform and overall."""
    keys = ["os", "metric"]
    history_df = series.platform_history(
        feed(spark, folder), HISTORY, platforms=(*PLATFORMS, ALL)
    )
    return forecasting.backtest(history_df, keys).select(
        *keys, "train_days", "horizon", "event_date", "actual", "last_week", "forecast"
    )


def baseline_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute six error metrics for two naive forecasts of each slice's DAU."""
    return forecast_scores(
        forecasting.naive_backtest(_load_slice_dau(spark, folder), SLICE_KEYS),
        SLICE_KEYS,
    )


def forecast_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the backtest errors of four models on each slice's DAU and identify the best model."""
    output_dir = new_scratch_dir(spark, "model-comparison")
    return jobs.run_model_comparison(
        spark, feed(spark, folder), output_dir, HISTORY, [FLASHMOB]
    )


def forecast_score_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model averaging with a single fit on each slice's DAU.

    Reports the improvement in six error metrics, with and without the flashmob regressor.
    """
    scores = jobs.score_models(
        materialize(_load_slice_dau(spark, folder)), SLICE_KEYS, [FLASHMOB]
    )
    return (
        jobs.build_model_comparison(scores, SLICE_KEYS)
        .drop("winner")
        .withColumnRenamed("metric", "score")
    )


def dau_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast feed DAU four weeks ahead with four models and flag the best model."""
    output_dir = new_scratch_dir(spark, "dau-forecast")
    return jobs.run_dau_forecast(
        spark, feed(spark, folder), output_dir, HISTORY, [FLASHMOB]
    )


def posterior_forecast_draws(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each slice's DAU four weeks ahead from 1,000 posterior sample paths and check convergence."""
    output_dir = new_scratch_dir(spark, "posterior-forecast")
    return jobs.run_posterior_forecast(
        spark, feed(spark, folder), output_dir, HISTORY, [FLASHMOB]
    )
