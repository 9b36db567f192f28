"""Resampling methods for evaluating experiments: A/A tests and the Poisson bootstrap."""

from __future__ import annotations

from functools import partial
from typing import Literal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.distributions import (
    DENSITY_POINTS,
    density,
    histogram,
    with_empty_bins,
)
from feedlens.operators.experiments import (
    EXPERIMENT_KEYS,
    GROUP_KEYS,
    Experiments,
    arm_ctrs,
    explode_arms,
    unit_buckets,
)
from feedlens.operators.frames import explode_range, explode_variants
from feedlens.operators.replicates import count_users_by_cell, replicate_sums
from feedlens.operators.sampling import subsamples
from feedlens.operators.significance import ARMS, mann_whitney, welch_test

AA_REPLICATES = 10_000
BOOTSTRAP_REPLICATES = 2_000

TestName = Literal["mann_whitney", "welch"]
TESTS = {"mann_whitney": partial(mann_whitney, bounded=True), "welch": welch_test}


def aa_p_values(
    units: DataFrame,
    sizes: DataFrame,
    replicates: int = AA_REPLICATES,
    test: TestName = "mann_whitney",
    seed: int = 0,
) -> DataFrame:
    """Compute a p-value per replicate by comparing CTR between new subsamples of both arms.

    With a valid split and no treatment effect, the p-values are approximately uniform. ``sizes``
    comes from ``sample_sizes``; ``p`` is null where the test is undefined.
    """
    keys = [*EXPERIMENT_KEYS, "replicate"]
    results = TESTS[test](subsamples(units, sizes, replicates, seed), "ctr", keys)
    all_replicates = sizes.select(
        *EXPERIMENT_KEYS, explode_range(1, replicates).alias("replicate")
    )
    return all_replicates.join(results.select(*keys, "p"), keys, "left")


def false_positive_rate(
    p_values: DataFrame, sizes: DataFrame, alpha: float
) -> DataFrame:
    """Compute the percentage of each experiment's replicates with ``p`` at or below ``alpha``."""
    significant_count = F.count_if(F.col("p") <= alpha)
    rates = p_values.groupBy(*EXPERIMENT_KEYS).agg(
        F.count("*").cast("int").alias("replicates"),
        (100 * significant_count / F.count("*")).alias("significant_percent"),
    )
    return sizes.join(rates, list(EXPERIMENT_KEYS))


def p_value_histogram(
    p_values: DataFrame, sizes: DataFrame, bins: int = 100
) -> DataFrame:
    """Count replicates per equal-width bin of [0, 1], including empty bins. A null ``p`` is treated as 1."""
    bin_index = F.least(
        F.floor(F.coalesce("p", F.lit(1.0)) * bins), F.lit(bins - 1)
    ).cast("int")
    bin_counts = p_values.groupBy(*EXPERIMENT_KEYS, bin_index.alias("bin")).agg(
        F.count("*").alias("hits")
    )
    all_bins = sizes.select(
        *EXPERIMENT_KEYS, explode_range(0, bins - 1).alias("bin"), "sample_size"
    )
    return all_bins.join(bin_counts, [*EXPERIMENT_KEYS, "bin"], "left").fillna(
        0, ["hits"]
    )


def p_value_density(
    p_values: DataFrame, sizes: DataFrame, experiments: Experiments
) -> DataFrame:
    """Estimate the density of p-values over [0, 1], or null if all are equal. A null ``p`` is treated as 1."""
    curves = density(
        p_values.fillna(1.0, ["p"]),
        "p",
        EXPERIMENT_KEYS,
        max_groups=experiments.count,
        limits=(0, 1),
    )
    grid = sizes.withColumn("grid_point", explode_range(0, DENSITY_POINTS - 1)).select(
        *EXPERIMENT_KEYS,
        "grid_point",
        (F.col("grid_point") / (DENSITY_POINTS - 1)).alias("x"),
        "sample_size",
    )
    return grid.join(curves.drop("x"), [*EXPERIMENT_KEYS, "grid_point"], "left")


def poisson_bootstrap(
    units: DataFrame, replicates: int = BOOTSTRAP_REPLICATES, seed: int = 0
) -> DataFrame:
    """Compute both arms' pooled CTRs and their ``diff`` per replicate, using Poisson(1) unit weights.

    The total weight of ``k`` identical units is sampled with a single Poisson(k) draw.
    """

    def draw_weighted_sums(
        rng: np.random.Generator, users: int, views: float, likes: float
    ) -> np.ndarray:
        return np.outer([views, likes], rng.poisson(users, replicates))

    keys = [*EXPERIMENT_KEYS, "arm"]
    totals = replicate_sums(
        count_users_by_cell(explode_arms(units), keys),
        keys,
        draw_weighted_sums,
        ["views", "likes"],
        seed,
    )
    return (
        totals.withColumns({f"is_{arm}": F.col("arm") == arm for arm in ARMS})
        .groupBy(*EXPERIMENT_KEYS, "replicate")
        .agg(*arm_ctrs())
        .withColumn("diff", F.col("control_ctr") - F.col("test_ctr"))
    )


def bootstrap_interval(
    units: DataFrame, bootstrap: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Compute the observed difference in pooled CTR and its bootstrap percentile confidence interval.

    Experiments are omitted unless both arms have views, since the difference is otherwise undefined.
    """
    observed = (
        units.groupBy(*EXPERIMENT_KEYS)
        .agg(*arm_ctrs())
        .select(
            *EXPERIMENT_KEYS,
            (F.col("control_ctr") - F.col("test_ctr")).alias("observed_diff"),
        )
        .dropna()
    )
    tail_prob = (1 - confidence) / 2
    percentiles = F.percentile("diff", [tail_prob, 0.5, 1 - tail_prob])
    intervals = bootstrap.groupBy(*EXPERIMENT_KEYS).agg(
        F.count("*").cast("int").alias("replicates"),
        F.count("diff").cast("int").alias("valid_replicates"),
        *[
            percentiles[i].alias(name)
            for i, name in enumerate(("ci_low", "median_diff", "ci_high"))
        ],
    )
    return observed.join(intervals, list(EXPERIMENT_KEYS))


def arm_ctr_histograms(
    units: DataFrame, bootstrap: DataFrame, experiments: Experiments, bins: int = 50
) -> DataFrame:
    """Build pooled CTR histograms over user buckets and bootstrap replicates to show overlap between groups.

    An experiment's two groups share bin edges within each ``method``. Groups without views are omitted.
    """
    arms = explode_variants(
        "arm", {arm: {"exp_group": f"{arm}_group", "ctr": f"{arm}_ctr"} for arm in ARMS}
    )
    bootstrap_ctrs = (
        bootstrap.join(experiments.table, list(EXPERIMENT_KEYS))
        .select("*", arms)
        .filter(
            (F.col("arm") == "control")
            | (F.col("control_group") != F.col("test_group"))
        )
        .select(*GROUP_KEYS, "ctr", F.lit("bootstrap").alias("method"))
    )
    all_ctrs = bootstrap_ctrs.union(
        unit_buckets(units).select(*GROUP_KEYS, "bucket_ctr", F.lit("bucket"))
    )
    bin_counts = histogram(
        all_ctrs,
        "ctr",
        [*EXPERIMENT_KEYS, "method"],
        ["exp_group"],
        bins,
        2 * experiments.count,
    )
    return with_empty_bins(bin_counts, bins).withColumnRenamed("count", "hits")
