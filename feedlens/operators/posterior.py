"""Bayesian forecasting of multiple series by sampling the damped-trend model's posterior.

Each chain of each series is one row, so chains run in parallel on the cluster, and Spark aggregates
their draws into prediction intervals and convergence diagnostics. The model is fitted to
``log(1 + value)``, which keeps paths non-negative and gives right-skewed intervals suited to counts.

Smoothing parameters have uniform priors, coefficients the normal prior implied by their ridge penalty,
and the noise variance the Jeffreys prior. The last two are conjugate and sampled exactly. Smoothing
parameters use independence Metropolis-Hastings, with a proposal tuned per chain during warm-up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.hashing import random_bits
from feedlens.operators.damped_trend import DampedTrend, fit
from feedlens.operators.forecasting import HORIZON, pack_series, regressor_matrix
from feedlens.operators.frames import explode_range, melt, repartition_by_keys

PARAMETERS = ("alpha", "beta", "gamma", "sigma")

# Upper bounds of the uniform priors on alpha, beta / alpha and gamma.
PRIOR_LIMITS = (1.0, 0.5, 0.5)

# The logistic proposal is refitted after each warm-up stage. Its scale is a fraction of the estimated
# standard deviation, chosen to make it somewhat wider than the posterior so that it covers the tails.
WARMUP_STAGES = 2
PROPOSAL_WIDTH = 0.7
MIN_SCALE = 0.6

# Thinning interval: keep every nth state of a chain.
THINNING = 3

# Chains are considered converged when split R-hat is below this threshold.
RHAT_THRESHOLD = 1.05


@dataclass(frozen=True)
class SamplerConfig:
    """MCMC settings for each series. ``warmup`` and ``draws`` are per chain."""

    chains: int = 4
    warmup: int = 500
    draws: int = 250
    seed: int = 0


def _logistic_log_density(logits: np.ndarray) -> np.ndarray:
    """Return the standard logistic log density, used for the proposal and the uniform prior in logit space."""
    return -(np.logaddexp(0, logits) + np.logaddexp(0, -logits)).sum(-1)


def _to_smoothing_params(logits: np.ndarray) -> np.ndarray:
    alpha, beta_ratio, gamma = (np.exp(-np.logaddexp(0, -logits)) * PRIOR_LIMITS).T
    return np.stack([alpha, alpha * beta_ratio, gamma], -1)


def _sample_smoothing_params(
    log_likelihood: Callable[[np.ndarray], np.ndarray],
    config: SamplerConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one chain of smoothing parameters, evaluating ``log_likelihood`` on proposals in batches."""

    def propose(
        loc: np.ndarray, scale: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        noise = rng.logistic(size=(count, 3))
        logits = loc + scale * noise
        return logits, log_likelihood(
            _to_smoothing_params(logits)
        ) + _logistic_log_density(logits) - _logistic_log_density(noise)

    loc, scale = np.zeros(3), np.ones(3)
    for _ in range(WARMUP_STAGES):
        logits, log_weights = propose(loc, scale, config.warmup // WARMUP_STAGES)
        weights = np.exp(log_weights - log_weights.max())
        loc = np.average(logits, 0, weights)
        scale = np.maximum(
            PROPOSAL_WIDTH * np.sqrt(np.average((logits - loc) ** 2, 0, weights)),
            MIN_SCALE,
        )

    logits, log_weights = propose(loc, scale, THINNING * config.draws)
    state_indices, current = [], 0
    for candidate, neg_log_uniform in enumerate(rng.exponential(size=len(log_weights))):
        current = (
            candidate
            if log_weights[candidate] + neg_log_uniform > log_weights[current]
            else current
        )
        state_indices.append(current)
    return _to_smoothing_params(logits[state_indices[THINNING - 1 :: THINNING]])


def _run_chain(
    model: DampedTrend,
    values: np.ndarray,
    regressors: np.ndarray,
    config: SamplerConfig,
    rng: np.random.Generator,
) -> dict[str, Sequence]:
    """Sample parameters and simulate one path per draw, including innovations and coefficient uncertainty."""
    fit_with_params = partial(fit, model, np.log1p(values[None]), regressors)
    parameters = _sample_smoothing_params(
        lambda candidates: fit_with_params(candidates).log_evidence[0], config, rng
    )
    fitted = fit_with_params(parameters)
    num_draws, num_coefficients, horizon = fitted.sway[0].shape
    sigma = np.sqrt(
        fitted.misfit[0] / rng.chisquare(max(fitted.freedom.item(), 1), num_draws)
    )
    process_noise = np.array(
        [
            np.convolve(rng.normal(size=horizon), impulse_response)[:horizon]
            for impulse_response in fitted.echo
        ]
    )
    coefficient_noise = (
        fitted.sway[0] * rng.normal(size=(num_draws, num_coefficients, 1))
    ).sum(1)
    paths = np.expm1(
        fitted.baseline[0]
        + fitted.lift[0]
        + sigma[:, None] * (process_noise + coefficient_noise)
    )
    return dict(
        zip(PARAMETERS, [*parameters.T, sigma]), path=list(np.maximum(paths, 0))
    )


def posterior_draws(
    series: DataFrame,
    by: Sequence[str],
    horizon: int = HORIZON,
    regressors: Sequence[str] = (),
    config: SamplerConfig = SamplerConfig(),
    model: DampedTrend = DampedTrend(),
) -> DataFrame:
    """Sample parameters and a forecast ``path`` starting at ``path_start`` per series, ``chain`` and ``draw``.

    Takes the same input as ``forecasting.forecast``.
    """
    chains = pack_series(series, by, regressors).withColumns(
        {
            "path_start": F.date_add("first_date", F.size("values")),
            "chain": explode_range(1, config.chains),
        }
    )
    key_columns = [*by, "path_start", "chain"]
    draw_fields = [
        "draw int",
        *[f"{name} double" for name in PARAMETERS],
        "path array<double>",
    ]
    schema = StructType(
        [
            *chains.select(*key_columns).schema,
            *StructType.fromDDL(", ".join(draw_fields)),
        ]
    )

    def sample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.to_dict("records")):
            values = row["values"].astype(float)
            regressor_values = regressor_matrix(
                row["regressors"].astype(float)[None],
                len(regressors),
                len(values) + horizon,
            )
            draws = _run_chain(
                model,
                values,
                regressor_values,
                config,
                np.random.default_rng(row["seed"]),
            )
            draw_ids = np.arange(1, config.draws + 1, dtype=np.int32)
            yield pd.DataFrame(
                {**{name: row[name] for name in key_columns}, "draw": draw_ids, **draws}
            )

    seeded = chains.withColumn("seed", random_bits(config.seed, *by, "chain"))
    return repartition_by_keys(seeded, "seed").mapInPandas(sample_partition, schema)


def convergence(
    draws: DataFrame, by: Sequence[str], config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Compute split R-hat per series and ``parameter`` (Gelman et al., 2013). Values near 1 indicate convergence."""
    half_length = config.draws // 2
    half_chain_stats = (
        melt(draws, [*by, "chain", "draw"], PARAMETERS)
        .groupBy(
            *by,
            F.col("metric").alias("parameter"),
            "chain",
            F.col("draw") > half_length,
        )
        .agg(F.avg("value").alias("mean"), F.var_samp("value").alias("variance"))
    )
    r_hat = F.sqrt(
        (half_length - 1) / half_length
        + F.try_divide(F.var_samp("mean"), F.avg("variance"))
    )
    return half_chain_stats.groupBy(*by, "parameter").agg(
        F.avg("mean").alias("mean"), r_hat.alias("r_hat")
    )


def _group_paths_by_date(draws: DataFrame, by: Sequence[str]) -> GroupedData:
    exploded = draws.select("*", F.posexplode("path").alias("offset", "value"))
    return exploded.groupBy(*by, F.date_add("path_start", "offset").alias("event_date"))


def posterior_bands(draws: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the median ``forecast`` and the 5th and 95th percentiles of the paths per series and date."""
    quantiles = F.percentile("value", [0.5, 0.05, 0.95])
    partitioned = repartition_by_keys(draws, *by) if by else draws
    return _group_paths_by_date(partitioned, by).agg(
        *[
            quantiles[i].alias(name)
            for i, name in enumerate(("forecast", "lower", "upper"))
        ]
    )


def example_paths(
    draws: DataFrame, by: Sequence[str], config: SamplerConfig = SamplerConfig()
) -> DataFrame:
    """Return each chain's last path as ``path_1``, ``path_2`` and so on, to plot with the prediction interval."""
    chain_ids = range(1, config.chains + 1)
    paths = [
        F.max(F.when(F.col("chain") == chain_id, F.col("value"))).alias(
            f"path_{chain_id}"
        )
        for chain_id in chain_ids
    ]
    return _group_paths_by_date(draws.where(F.col("draw") == config.draws), by).agg(
        *paths
    )
