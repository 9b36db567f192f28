"""The arithmetic of the seasonal damped-trend model, run on batches of series inside tasks.

A series is a long-run line, plus the effect of its regressors, plus a remainder that follows
exponential smoothing with a damped trend and an additive season (Gardner and McKenzie, 1985).
Smoothing is linear, so the line and the regressors can be smoothed alongside the series and their
coefficients found afterwards by least squares on the one-step errors.

Array axes are, in this order and where present: series, parameter set, column, day.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

# Ridge penalties. They keep a week or two of history from setting a steep line, and give no effect
# to a regressor that has never been on.
SLOPE_PENALTY = 1_000.0
REGRESSOR_PENALTY = 0.01

# The share of the long-run slope that survives each further day ahead.
SLOPE_DAMPING = 0.9

# The shares of a departure from the recent level that may survive each day, slowest reversion first.
PERSISTENCE_GRID = 1 - np.linspace(0, 1, 101) ** 2

# Added to a sum of squared errors, so that a perfect fit still has a finite likelihood.
ERROR_FLOOR = 1e-9


@dataclass(frozen=True)
class DampedTrend:
    """The model's settings, with the grid of smoothing parameters to try.

    ``plain_line`` gives the textbook variant: the line is fitted to the raw values and extended
    undamped. It suits long, steady series, but overshoots after short ones. A forecast's mean stays
    within the factor ``max_shift`` of that of the last ``recent_days`` (see ``revert``); ``None`` lets it go.
    """

    season: int = 7
    damping: float = 0.8
    alphas: tuple[float, ...] = (0.1, 0.3, 0.6)
    betas: tuple[float, ...] = (0.0, 0.05)
    gammas: tuple[float, ...] = (0.0, 0.1, 0.3)
    plain_line: bool = False
    recent_days: int = 28
    max_shift: float | None = 2.0

    def grid(self) -> np.ndarray:
        return np.array(list(product(self.alphas, self.betas, self.gammas)))


class FitResult(NamedTuple):
    """What each parameter set makes of each series."""

    sse: np.ndarray  # sum of squared one-step errors
    misfit: np.ndarray  # the same plus the ridge penalties
    freedom: np.ndarray  # observations left after those spent on the season
    log_evidence: np.ndarray  # likelihood, with coefficients and noise integrated out
    baseline: np.ndarray  # prediction per day ahead, with future regressors at 0
    lift: np.ndarray  # what the future regressors add to it
    echo: np.ndarray  # the share of a shock that remains after 0, 1, ... days
    sway: (
        np.ndarray
    )  # how independent unit errors in the coefficients move the prediction


def _masked_mean(
    values: np.ndarray, seen: np.ndarray, default: np.ndarray | float
) -> np.ndarray:
    count = seen.sum(-1)
    return np.where(count > 0, (values * seen).sum(-1) / np.maximum(count, 1), default)


def _smooth(
    model: DampedTrend,
    columns: np.ndarray,
    seen: np.ndarray,
    parameters: np.ndarray,
    horizon: int,
) -> tuple[np.ndarray, np.ndarray]:
    """The one-step errors of each column, and its continuation. Unseen days teach nothing."""
    alpha, beta, gamma = (parameters[..., index, None] for index in range(3))
    days = columns.shape[-1]
    period = model.season
    damping = model.damping
    level = trend = np.zeros(np.broadcast_shapes(columns.shape[:-1], alpha.shape))
    overall = _masked_mean(columns, seen, 0.0)
    season = [
        level + _masked_mean(columns[..., w::period], seen[..., w::period], overall)
        for w in range(period)
    ]
    errors = []
    for day in range(days):
        trend = damping * trend
        error = (columns[..., day] - level - trend - season[day % period]) * seen[
            ..., day
        ]
        level, trend = level + trend + alpha * error, trend + beta * error
        season[day % period] += gamma * error
        errors.append(error)
    ahead = []
    for day in range(days, days + horizon):
        trend = damping * trend
        level = level + trend
        ahead.append(level + season[day % period])
    return np.stack(errors, -1), np.stack(ahead, -1)


def fit(
    model: DampedTrend,
    values: np.ndarray,
    regressors: np.ndarray,
    parameters: np.ndarray,
) -> FitResult:
    """Fit every series under every ``(alpha, beta, gamma)``.

    ``values`` may hold NaN for unknown days. ``regressors`` run on past them, over the days to predict.
    """
    count, days = values.shape
    horizon = regressors.shape[-1] - days
    steps = np.arange(1, horizon + 1)
    fade = 1.0 if model.plain_line else SLOPE_DAMPING
    line = np.concatenate([np.arange(days), days - 1 + np.cumsum(fade**steps)])
    inputs = np.concatenate([np.tile(line, (count, 1, 1)), regressors], 1)[:, None]
    seen = ~np.isnan(values)[:, None, None]
    columns = np.concatenate(
        [np.nan_to_num(values)[:, None, None], inputs[..., :days]], 2
    )
    errors, ahead = _smooth(model, columns, seen, parameters, horizon)

    basis = (
        (columns - _masked_mean(columns, seen, 0.0)[..., None]) * seen
        if model.plain_line
        else errors
    )
    penalty = np.full(inputs.shape[2], REGRESSOR_PENALTY)
    penalty[0] = np.finfo(float).tiny if model.plain_line else SLOPE_PENALTY
    products = np.einsum("sgid,sgjd->sgij", basis[:, :, 1:], basis)
    precision = products[..., 1:] + np.diag(penalty)
    coefficients = np.linalg.solve(precision, products[..., :1])

    sse = ((errors[:, :, 0] - (coefficients * errors[:, :, 1:]).sum(2)) ** 2).sum(-1)
    remainder = ahead[:, :, 0] - (coefficients * ahead[:, :, 1:]).sum(2)
    effects = coefficients * inputs[..., days:]
    freedom = seen.sum((2, 3)) - model.season
    misfit = sse + (penalty * coefficients[..., 0] ** 2).sum(-1)
    alpha, beta, gamma = (parameters[..., index, None] for index in range(3))
    later = (
        alpha
        + beta * np.cumsum(model.damping**steps)
        + gamma * (steps % model.season == 0)
    )
    return FitResult(
        sse=sse,
        misfit=misfit,
        freedom=freedom,
        log_evidence=-(
            np.maximum(freedom, 1) * np.log(misfit + ERROR_FLOOR)
            + np.linalg.slogdet(precision)[1]
        )
        / 2,
        baseline=remainder + effects[:, :, 0],
        lift=effects[:, :, 1:].sum(2),
        echo=np.concatenate([np.ones_like(alpha), later[..., :-1]], -1),
        sway=np.linalg.solve(
            np.linalg.cholesky(precision), inputs[..., days:] - ahead[:, :, 1:]
        ),
    )


def weights(fitted: FitResult, values: np.ndarray, estimator: str) -> np.ndarray:
    """Each parameter set's share in a forecast: all on the ``best``, or ``averaged`` by likelihood."""
    sse = fitted.sse
    least = fitted.sse.min(1, keepdims=True)
    if estimator == "best":
        return np.eye(sse.shape[1])[
            (sse <= least + ERROR_FLOOR * (1 + least)).argmax(1)
        ]
    observations = (~np.isnan(values)).sum(1, keepdims=True)
    likelihood = ((sse + ERROR_FLOOR) / (least + ERROR_FLOOR)) ** (-observations / 2)
    return likelihood / likelihood.sum(1, keepdims=True)


def apply_mean_reversion(
    model: DampedTrend, baseline: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Let a forecast that strays from the recent level fade back into the recent average season.

    Smoothing follows the last few days, which are too little evidence for a lasting change of more than
    ``max_shift``. The fade is the slowest that keeps the mean within that factor, so most forecasts have none.
    """
    if model.max_shift is None:
        return baseline
    baseline = np.maximum(baseline, 0)
    recent = values[:, -model.recent_days :]
    seen = ~np.isnan(recent)
    filled = np.nan_to_num(recent)
    steps = np.arange(baseline.shape[1])
    level = _masked_mean(filled, seen, baseline.mean(1))

    def near(means: np.ndarray, levels: np.ndarray) -> np.ndarray:
        return np.maximum(means, levels) * (
            1 + ERROR_FLOOR
        ) <= model.max_shift * np.minimum(means, levels)

    phases = [
        _masked_mean(filled[:, w :: model.season], seen[:, w :: model.season], level)
        for w in range(model.season)
    ]
    usual = np.stack(phases, 1)[:, (recent.shape[1] + steps) % model.season]
    for row in np.flatnonzero(~near(baseline.mean(1), level)):
        goal = usual[row] if near(usual[row].mean(), level[row]) else level[row]
        paths = goal + PERSISTENCE_GRID[:, None] ** (steps + 1) * (baseline[row] - goal)
        baseline[row] = paths[near(paths.mean(1), level[row]).argmax()]
    return baseline


def predict(
    model: DampedTrend, fitted: FitResult, values: np.ndarray, estimator: str
) -> tuple[np.ndarray, ...]:
    """The baseline, the regressors' lift and the predictive standard deviation per day ahead.

    The deviation includes how far ``revert`` has moved the baseline, as the change may last after all.
    """
    share = weights(fitted, values, estimator)[..., None]
    baseline = apply_mean_reversion(model, (share * fitted.baseline).sum(1), values)
    lift = (share * fitted.lift).sum(1)
    seen = ~np.isnan(values)
    filled = np.nan_to_num(values)
    scatter = _masked_mean(
        (filled - _masked_mean(filled, seen, 0.0)[:, None]) ** 2, seen, np.nan
    )[:, None]
    # A single season fits perfectly and says nothing about noise, so its own scatter stands in.
    noise = np.where(
        fitted.freedom > 0, fitted.sse / np.maximum(fitted.freedom, 1), scatter
    )
    season_doubt = 1 - np.maximum(fitted.freedom, 0) / np.maximum(
        seen.sum(1, keepdims=True), 1
    )
    doubt = (
        np.cumsum(fitted.echo**2, -1)
        + (fitted.sway**2).sum(2)
        + season_doubt[..., None]
    )
    within = noise[..., None] * doubt
    between = (fitted.baseline + fitted.lift - (baseline + lift)[:, None]) ** 2
    return baseline, lift, np.sqrt((share * (within + between)).sum(1))
