"""Forecast and backtest many daily time series in parallel.

The input has one row per series (the ``by`` columns) and ``event_date``, without gaps, and a
``value`` that may be null where it is missing. Spark packs each series into one row, replicates that
row per fold, truncates it to the fold's training window, and distributes the fits across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.statistics import critical_z
from feedlens.operators.damped_trend import DampedTrend, fit, predict, weights
from feedlens.operators.frames import (
    explode_range,
    explode_literals,
    explode_variants,
    repartition_by_keys,
)
from feedlens.operators.series import CAMPAIGN_KINDS, future_frame, with_campaign_flags
from feedlens.periods import Period

HORIZON = 28
ESTIMATORS = ("best", "averaged")
NAIVE_MODELS = ("last_value", "last_week")

# Prediction intervals span the 5th to the 95th percentile.
BAND_Z_SCORE = critical_z(0.10)

# Approximate limit on the values in a batch of series fitted together, to bound task memory.
MAX_VALUES_PER_BATCH = 16_384


@dataclass(frozen=True)
class Folds:
    """Expanding-window folds: train on the first days of a series and predict the next ones."""

    min_train: int = 7
    horizon: int = HORIZON
    step: int = 1


def pack_series(
    series: DataFrame, by: Sequence[str], regressors: Sequence[str] = ()
) -> DataFrame:
    """Pack each series into one row with ``first_date`` and date-ordered ``values`` and ``regressors`` arrays.

    Rows marked ``is_future``, if that column exists, contribute their regressors only.
    """
    is_past = ~F.col("is_future") if "is_future" in series.columns else F.lit(True)
    inputs = F.array(*regressors).cast("array<double>").alias("inputs")
    sorted_rows = F.sort_array(F.collect_list(F.struct("event_date", "value", inputs)))
    return series.groupBy(*by).agg(
        F.min("event_date").alias("first_date"),
        F.slice(sorted_rows["value"], 1, F.count_if(is_past).cast("int"))
        .cast("array<double>")
        .alias("values"),
        F.flatten(sorted_rows["inputs"]).alias("regressors"),
    )


def _repartition_series(packed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition packed series, which are so small that Spark would otherwise fit them all in one task."""
    return repartition_by_keys(packed_df, *by, "first_date")


def regressor_matrix(packed: np.ndarray, regressors: int, num_days: int) -> np.ndarray:
    """Reshape packed regressor rows to ``(series, regressor, day)``, zero-padding to ``num_days``."""
    padded = np.pad(packed, [(0, 0), (0, num_days * regressors - packed.shape[1])])
    return padded.reshape(len(packed), num_days, regressors).swapaxes(1, 2)


def _make_batched_udf(
    batch_fn: Callable[..., Sequence[np.ndarray]], outputs: Sequence[str]
) -> Callable[..., Column]:
    """Build a pandas UDF over values and regressors arrays that calls ``batch_fn`` on batches of equal-length rows."""

    def apply_in_batches(values: pd.Series, regressors: pd.Series) -> pd.DataFrame:
        results = [None] * len(values)
        indices_by_shape = values.groupby(
            [values.map(len), regressors.map(len)]
        ).indices
        for (num_days, _), indices in indices_by_shape.items():
            batch_size = max(1, MAX_VALUES_PER_BATCH // num_days)
            for batch in (
                indices[start : start + batch_size]
                for start in range(0, len(indices), batch_size)
            ):
                arrays = (
                    np.stack(column.to_numpy()[batch]).astype(float)
                    for column in (values, regressors)
                )
                for index, result in zip(batch, zip(*batch_fn(*arrays))):
                    results[index] = result
        return pd.DataFrame(results, columns=list(outputs))

    return F.pandas_udf(
        apply_in_batches, ", ".join(f"{name} array<double>" for name in outputs)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _explode_horizon(packed_df: DataFrame, horizon: int) -> DataFrame:
    return packed_df.withColumn("horizon", explode_range(1, horizon)).withColumn(
        "event_date",
        F.date_add("first_date", F.col("train_days") + F.col("horizon") - 1),
    )


def _predict(
    packed_df: DataFrame,
    horizon: int,
    regressors: int,
    estimators: Sequence[str],
    model: DampedTrend,
) -> DataFrame:
    """Fit each packed series on its first ``train_days`` and return one row per estimator and forecast day."""
    if unknown := set(estimators) - set(ESTIMATORS):
        raise ValueError(
            f"unknown estimators {sorted(unknown)}; choose from {ESTIMATORS}"
        )
    parts = ("baseline", "lift", "deviation")

    def fit_predict(values: np.ndarray, inputs: np.ndarray) -> list[np.ndarray]:
        inputs = regressor_matrix(inputs, regressors, values.shape[1] + horizon)
        fitted = fit(model, values, inputs, model.grid())
        return [
            part
            for estimator in estimators
            for part in predict(model, fitted, values, estimator)
        ]

    train_days = F.col("train_days")
    fitted = _make_batched_udf(
        fit_predict,
        [f"{estimator}_{part}" for estimator in estimators for part in parts],
    )(
        F.slice("values", 1, train_days),
        F.slice("regressors", 1, (train_days + horizon) * regressors),
    )
    models = {
        estimator: {
            part: F.col(f"_fit.{estimator}_{part}")[F.col("horizon") - 1]
            for part in parts
        }
        for estimator in estimators
    }
    point_forecast = F.col("baseline") + F.col("lift")
    margin = BAND_Z_SCORE * F.col("deviation")
    outputs = {
        "forecast": point_forecast,
        "lower": point_forecast - margin,
        "upper": point_forecast + margin,
        "baseline": F.col("baseline"),
    }
    is_fitted = F.col("deviation").isNotNull() & ~F.isnan("deviation")
    return (
        _explode_horizon(packed_df.withColumn("_fit", fitted), horizon)
        .select("*", explode_variants("model", models))
        .withColumns(
            {
                name: F.when(is_fitted, F.greatest(value, F.lit(0.0)))
                for name, value in outputs.items()
            }
        )
    )


def forecast(
    series: DataFrame,
    by: Sequence[str],
    horizon: int = HORIZON,
    regressors: Sequence[str] = (),
    estimators: Sequence[str] = ("averaged",),
    model: DampedTrend = DampedTrend(),
) -> DataFrame:
    """Forecast each series, returning ``forecast``, ``lower`` and ``upper`` per ``model`` and future date.

    The ``best`` estimator uses the grid's best parameter set, and ``averaged`` weights all of them
    by their likelihood. Regressors take their future values from rows marked ``is_future``, and are
    0 beyond those; ``baseline`` is the forecast with all regressors set to 0. ``recent_mean`` averages
    the last ``horizon`` days, for comparison. Predictions are clipped at 0, and are null for a series
    with no observed values.
    """
    recent_values = F.array_compact(F.slice(F.reverse("values"), 1, horizon))
    packed_df = _repartition_series(
        pack_series(series, by, regressors), by
    ).withColumns(
        {
            "train_days": F.size("values"),
            "recent_mean": F.try_divide(
                _array_sum(recent_values), F.size(recent_values)
            ),
        }
    )
    predictions_df = _predict(
        packed_df.where(F.col("train_days") > 0),
        horizon,
        len(regressors),
        estimators,
        model,
    )
    return predictions_df.select(
        *by,
        "model",
        "event_date",
        "forecast",
        "lower",
        "upper",
        "baseline",
        "recent_mean",
    )


def forecast_with_campaigns(
    series: DataFrame,
    by: Sequence[str],
    campaigns: DataFrame,
    history: Period,
    horizon: int = HORIZON,
) -> DataFrame:
    """Run ``forecast`` with a flag per campaign kind, applying the lift fitted on past campaigns to planned ones."""
    full_period = history.joined(Period.after(history.end, horizon))
    input_df = with_campaign_flags(
        future_frame(series, by, ["value"], history.end, horizon),
        campaigns,
        full_period,
    )
    return with_campaign_flags(
        forecast(input_df, by, horizon, CAMPAIGN_KINDS), campaigns, full_period
    ).select(
        *by, "event_date", *CAMPAIGN_KINDS, "forecast", "lower", "upper", "baseline"
    )


def grid_search(
    series: DataFrame, by: Sequence[str], model: DampedTrend = DampedTrend()
) -> DataFrame:
    """Compute each series' sum of squared one-step errors (``sse``) at every grid point and flag the best."""

    def score_grid(values: np.ndarray, _: np.ndarray) -> list[np.ndarray]:
        empty_regressors = np.empty((len(values), 0, values.shape[1] + 1))
        fitted = fit(model, values, empty_regressors, model.grid())
        return [fitted.sse, weights(fitted, values, "best")]

    param_grid = {
        index: {
            name: F.lit(value)
            for name, value in zip(("alpha", "beta", "gamma"), params)
        }
        for index, params in enumerate(model.grid().tolist())
    }
    sse, weight = (F.col(f"_fit.{name}")[F.col("point")] for name in ("sse", "share"))
    return (
        _repartition_series(pack_series(series, by), by)
        .withColumn(
            "_fit",
            _make_batched_udf(score_grid, ["sse", "share"])("values", "regressors"),
        )
        .select("*", explode_variants("point", param_grid))
        .select(
            *by,
            "alpha",
            "beta",
            "gamma",
            sse.alias("sse"),
            (weight > 0).alias("is_best"),
        )
    )


def _explode_folds(packed_df: DataFrame, by: Sequence[str], folds: Folds) -> DataFrame:
    max_train = F.size("values") - folds.horizon
    cutoffs = F.when(
        max_train >= folds.min_train,
        F.sequence(F.lit(folds.min_train), max_train, F.lit(folds.step)),
    )
    prev_values, next_values = (
        F.slice("values", start, F.col("train_days") - 1) for start in (1, 2)
    )
    squared_diffs = F.array_compact(
        F.zip_with(prev_values, next_values, lambda a, b: (b - a) * (b - a))
    )
    return repartition_by_keys(
        packed_df.withColumn("train_days", F.explode(cutoffs)), *by, "train_days"
    ).withColumns(
        {"changes": F.size(squared_diffs), "squared_change": _array_sum(squared_diffs)}
    )


def _fold_columns(season_length: int) -> list[Column | str]:
    """Return the backtest columns reported with the forecast: actuals, naive forecasts and the error scale."""
    values = F.col("values")
    train_days = F.col("train_days")
    offset = F.col("horizon") - 1
    return [
        "train_days",
        "horizon",
        "event_date",
        values[train_days + offset].alias("actual"),
        values[train_days - 1].alias("last_value"),
        F.get(values, train_days - season_length + offset % season_length).alias(
            "last_week"
        ),
        "changes",
        "squared_change",
    ]


def backtest(
    series: DataFrame,
    by: Sequence[str],
    folds: Folds = Folds(),
    regressors: Sequence[str] = (),
    estimators: Sequence[str] = ("averaged",),
    model: DampedTrend = DampedTrend(),
) -> DataFrame:
    """Refit on every fold and return ``forecast`` and ``actual`` per model, ``train_days`` and ``horizon``.

    ``changes`` and ``squared_change`` are the count and sum of squared first differences in the
    fold's training window, which ``forecast_scores`` uses to scale errors.
    """
    folds_df = _explode_folds(pack_series(series, by, regressors), by, folds)
    predictions_df = _predict(
        folds_df, folds.horizon, len(regressors), estimators, model
    )
    return predictions_df.select(*by, "model", *_fold_columns(model.season), "forecast")


def naive_backtest(
    series: DataFrame, by: Sequence[str], folds: Folds = Folds(), season_length: int = 7
) -> DataFrame:
    """Backtest the naive (last value) and seasonal naive (last week) baselines."""
    horizon_df = _explode_horizon(
        _explode_folds(pack_series(series, by), by, folds), folds.horizon
    )
    models = explode_variants(
        "model", {name: {"forecast": name} for name in NAIVE_MODELS}
    )
    return horizon_df.select(*by, *_fold_columns(season_length)).select("*", models)


def model_names(regressor: str) -> list[str]:
    """Return the four candidate model names: each estimator without and with the regressor."""
    return [*ESTIMATORS, *[f"{estimator}_{regressor}" for estimator in ESTIMATORS]]


def run_candidate_models(
    operator: Callable[..., DataFrame],
    series: DataFrame,
    by: Sequence[str],
    regressor: str,
    **options: object,
) -> DataFrame:
    """Apply ``forecast`` or ``backtest`` for all of ``model_names`` in one pass."""
    uses_regressor = F.col("_informed")
    variants_df = series.withColumn(
        "_informed", explode_literals([False, True])
    ).withColumn(regressor, F.when(uses_regressor, F.col(regressor)).otherwise(0))
    result_df = operator(
        variants_df,
        [*by, "_informed"],
        regressors=[regressor],
        estimators=ESTIMATORS,
        **options,
    )
    return result_df.withColumn(
        "model", F.concat_ws("_", "model", F.when(uses_regressor, regressor))
    ).drop("_informed")
