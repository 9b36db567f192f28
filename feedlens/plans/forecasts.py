"""Forecasting jobs for feed metrics, with backtests for model selection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import forecasting, posterior
from feedlens.operators.damped_trend import DampedTrend
from feedlens.operators.forecasting import Folds
from feedlens.operators.frames import explode_variants
from feedlens.operators.posterior import SamplerConfig
from feedlens.operators.scoring import compare_models, forecast_scores
from feedlens.operators.series import (
    future_frame,
    overall_history,
    period_flag,
    series_coverage,
    slice_history,
)
from feedlens.operators.slices import SLICE_KEYS
from feedlens.periods import Period
from feedlens.sources.logs import Source, read_campaigns, read_feed
from feedlens.sources.tables import deliver, write_results

REGRESSOR = "flashmob"
CANDIDATE_MODELS = forecasting.model_names(REGRESSOR)
BASELINE_MODEL = "last_week"

# The overall audience is less volatile than individual slices.
AUDIENCE_MODEL = DampedTrend(max_shift=1.5)

logger = logging.getLogger(__name__)


def _backtest_models(
    history: DataFrame,
    by: Sequence[str],
    flashmobs: Sequence[Period],
    folds: Folds,
    model: DampedTrend = DampedTrend(),
) -> DataFrame:
    model_input = history.withColumn(REGRESSOR, period_flag(*flashmobs))
    candidate_preds = forecasting.run_candidate_models(
        forecasting.backtest, model_input, by, REGRESSOR, folds=folds, model=model
    )
    naive_preds = forecasting.naive_backtest(history, by, folds)
    return candidate_preds.unionByName(
        naive_preds.filter(F.col("model") == BASELINE_MODEL)
    )


def score_models(
    history: DataFrame,
    by: Sequence[str],
    flashmobs: Sequence[Period],
    folds: Folds = Folds(),
) -> DataFrame:
    """Compute six backtest metrics per series for the four candidate models and the baseline."""
    return forecast_scores(_backtest_models(history, by, flashmobs, folds), by)


def build_model_comparison(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot scores by model per series and metric, and add the model averaging gain with and without the regressor."""
    suffixes = {"plain_diff": "", f"{REGRESSOR}_diff": f"_{REGRESSOR}"}
    gain_cols = {
        name: F.col(f"best{suffix}") - F.col(f"averaged{suffix}")
        for name, suffix in suffixes.items()
    }
    return compare_models(scores, by, CANDIDATE_MODELS, [BASELINE_MODEL]).withColumns(
        gain_cols
    )


def _compare_to_baseline(scores: DataFrame) -> DataFrame:
    """Compare each candidate's WMAPE with the baseline's. If none has a score, mark the first by name as best."""
    candidate_wmapes = explode_variants(
        "model", {name: {"backtest_wmape": name} for name in CANDIDATE_MODELS}
    )
    return (
        scores.filter(F.col("metric") == "wmape")
        .select(
            candidate_wmapes, F.col(BASELINE_MODEL).alias("baseline_wmape"), "winner"
        )
        .withColumn(
            "is_best",
            F.col("model") == F.coalesce("winner", F.lit(min(CANDIDATE_MODELS))),
        )
        .drop("winner")
    )


def run_dau_forecast(
    spark: SparkSession,
    feed: Source,
    output: str,
    history: Period,
    flashmobs: Sequence[Period] = (),
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast feed DAU with four models, backtest each, and flag the one with the lowest WMAPE.

    ``flashmobs`` may include future periods. Writes ``history``, its ``coverage`` (with the first and
    last date), ``predictions`` for every fold, ``scores`` (six metrics, one column per model) and
    ``forecast`` (also returned).
    """
    series_keys = ["metric"]
    folds = Folds(horizon=horizon)
    logger.info(
        "forecasting DAU from its history of %s to %s", history.start, history.end
    )
    history_df = deliver(
        overall_history(read_feed(spark, feed), history, ["dau"]), output, "history"
    )
    predictions = write_results(
        output,
        coverage=series_coverage(
            history_df.filter(F.col("value") > 0), series_keys, folds.min_train, horizon
        ),
        predictions=_backtest_models(
            history_df, series_keys, flashmobs, folds, AUDIENCE_MODEL
        ),
    )["predictions"]
    scores = build_model_comparison(forecast_scores(predictions))
    model_input = future_frame(
        history_df, series_keys, ["value"], history.end, horizon
    ).withColumn(REGRESSOR, period_flag(*flashmobs))
    forecast = (
        forecasting.run_candidate_models(
            forecasting.forecast,
            model_input,
            series_keys,
            REGRESSOR,
            horizon=horizon,
            model=AUDIENCE_MODEL,
        )
        .select("model", "event_date", "forecast", "lower", "upper")
        .join(_compare_to_baseline(scores), "model", "left")
        .fillna(False, ["is_best"])
    )
    return write_results(output, scores=scores, forecast=forecast)["forecast"]


def run_slice_forecast(
    spark: SparkSession,
    feed: Source,
    campaigns: Source,
    output: str,
    history: Period,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast four metrics per slice, with and without planned campaigns, and write the result as ``forecast``."""
    history_df = slice_history(read_feed(spark, feed), history)
    campaigns_df = read_campaigns(spark, campaigns)
    forecast = forecasting.forecast_with_campaigns(
        history_df, [*SLICE_KEYS, "metric"], campaigns_df, history, horizon
    )
    return deliver(forecast, output, "forecast")


def run_model_comparison(
    spark: SparkSession,
    feed: Source,
    output: str,
    history: Period,
    flashmobs: Sequence[Period] = (),
    folds: Folds = Folds(),
) -> DataFrame:
    """Backtest four models on each slice's DAU and select the one with the lowest mean absolute error.

    Writes ``history``, the six ``scores`` per slice and model, their ``differences``, and
    ``comparison`` (also returned).
    """
    history_df = deliver(
        slice_history(read_feed(spark, feed), history, ["dau"]), output, "history"
    )
    pivoted_scores = build_model_comparison(
        deliver(
            score_models(history_df, SLICE_KEYS, flashmobs, folds), output, "scores"
        ),
        SLICE_KEYS,
    )
    comparison = pivoted_scores.filter(F.col("metric") == "mae").select(
        *SLICE_KEYS,
        BASELINE_MODEL,
        *CANDIDATE_MODELS,
        F.col("plain_diff").alias("averaging_gain"),
        "winner",
    )
    return write_results(output, differences=pivoted_scores, comparison=comparison)[
        "comparison"
    ]


def run_posterior_forecast(
    spark: SparkSession,
    feed: Source,
    output: str,
    history: Period,
    flashmobs: Sequence[Period] = (),
    horizon: int = forecasting.HORIZON,
    sampling: SamplerConfig = SamplerConfig(),
) -> DataFrame:
    """Forecast each slice's DAU from posterior draws, with asymmetric prediction intervals and a convergence check.

    Writes ``draws`` (parameters and forecast path per draw), ``bands`` (prediction intervals) and
    ``convergence`` per parameter. Returns the intervals with one sample path per chain and the
    maximum ``r_hat`` across each slice's parameters.
    """
    history_df = slice_history(read_feed(spark, feed), history, ["dau"])
    model_input = future_frame(
        history_df, SLICE_KEYS, ["value"], history.end, horizon
    ).withColumn(REGRESSOR, period_flag(*flashmobs))
    draws = deliver(
        posterior.posterior_draws(
            model_input, SLICE_KEYS, horizon, [REGRESSOR], sampling
        ),
        output,
        "draws",
    )
    results = write_results(
        output,
        bands=posterior.posterior_bands(draws, SLICE_KEYS),
        convergence=posterior.convergence(draws, SLICE_KEYS, sampling),
    )
    max_r_hat = (
        results["convergence"].groupBy(*SLICE_KEYS).agg(F.max("r_hat").alias("r_hat"))
    )
    return (
        results["bands"]
        .join(
            posterior.example_paths(draws, SLICE_KEYS, sampling),
            [*SLICE_KEYS, "event_date"],
        )
        .join(max_r_hat, list(SLICE_KEYS))
        .withColumn("converged", F.col("r_hat") < posterior.RHAT_THRESHOLD)
    )
