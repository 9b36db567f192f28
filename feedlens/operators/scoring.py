"""Backtest scoring and model selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.frames import melt

SCORES = ("smape", "wmape", "mape", "mse", "mae", "rmsse")


def forecast_scores(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute six error metrics per series and ``model``, pooled over all folds (Hyndman and Koehler, 2006).

    Terms that would divide by zero are skipped, and a metric with no valid terms is null.
    """
    abs_actual = F.abs("actual")
    abs_error = F.abs(F.col("actual") - F.col("forecast"))
    mse = F.avg(abs_error * abs_error)
    scale = F.try_divide(F.sum("squared_change"), F.sum("changes"))
    return predictions.groupBy(*by, "model").agg(
        F.avg(F.try_divide(2 * abs_error, abs_actual + F.abs("forecast"))).alias(
            "smape"
        ),
        F.try_divide(F.sum(abs_error), F.sum(abs_actual)).alias("wmape"),
        F.avg(F.try_divide(abs_error, abs_actual)).alias("mape"),
        mse.alias("mse"),
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.try_divide(mse, scale)).alias("rmsse"),
    )


def compare_models(
    scores: DataFrame,
    by: Sequence[str],
    candidates: Sequence[str],
    baselines: Sequence[str] = (),
) -> DataFrame:
    """Pivot scores to a column per model and select the lowest-error candidate per series and ``metric``.

    Ties are broken alphabetically. ``baselines`` are included for reference but are never the ``winner``.
    """
    columns = [
        F.max(F.when(F.col("model") == name, F.col("value"))).alias(name)
        for name in (*baselines, *candidates)
    ]
    candidate_scores = [
        F.when(
            F.isnotnull(name),
            F.struct(F.col(name).alias("score"), F.lit(name).alias("name")),
        )
        for name in candidates
    ]
    pivoted_df = (
        melt(scores, [*by, "model"], SCORES).groupBy(*by, "metric").agg(*columns)
    )
    return pivoted_df.withColumn(
        "winner", F.array_min(F.array(*candidate_scores))["name"]
    )
