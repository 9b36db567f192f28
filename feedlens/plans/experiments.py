"""Experiment analysis jobs that compute test results and chart data from raw events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.statistics import SIGNIFICANCE_LEVEL
from feedlens.operators import resampling, sampling, scorecards
from feedlens.operators.distributions import histogram
from feedlens.operators.experiments import (
    EXPERIMENT_KEYS,
    Experiments,
    experiment_units,
    group_summary,
)
from feedlens.periods import Period
from feedlens.sources.logs import Source, read_experiments, read_feed
from feedlens.sources.tables import deliver, write_results


def _write_units(
    spark: SparkSession,
    feed: Source,
    output: str,
    period: Period,
    pairs: Sequence[tuple[int, int]],
) -> tuple[DataFrame, Experiments]:
    experiments = Experiments.of_pairs(spark, period, pairs)
    return (
        deliver(experiment_units(read_feed(spark, feed), experiments), output, "units"),
        experiments,
    )


def run_aa_test(
    spark: SparkSession,
    feed: Source,
    output: str,
    period: Period,
    groups: tuple[int, int],
    sample_size: int = sampling.SAMPLE_SIZE,
    replicates: int = resampling.AA_REPLICATES,
    test: resampling.TestName = "mann_whitney",
    significance: float = SIGNIFICANCE_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Run an A/A test to measure how often subsamples of two untreated groups differ significantly in CTR.

    A valid split has a false positive rate close to the significance level. Writes ``units``, ``sample_sizes``,
    ``p_values``, ``p_value_histogram``, ``p_value_density``, ``ctr_histograms`` and ``verdict`` (also returned).
    """
    units, experiments = _write_units(spark, feed, output, period, [groups])
    sample_sizes = deliver(
        sampling.sample_sizes(units, experiments, sample_size), output, "sample_sizes"
    )
    p_values = deliver(
        resampling.aa_p_values(units, sample_sizes, replicates, test, seed),
        output,
        "p_values",
    )
    return write_results(
        output,
        p_value_histogram=resampling.p_value_histogram(p_values, sample_sizes),
        p_value_density=resampling.p_value_density(
            p_values, sample_sizes, experiments
        ).drop(*EXPERIMENT_KEYS),
        ctr_histograms=histogram(units, "ctr", split=["exp_group"]),
        verdict=resampling.false_positive_rate(
            p_values, sample_sizes, significance
        ).drop(*EXPERIMENT_KEYS),
    )["verdict"]


def run_ab_test(
    spark: SparkSession,
    feed: Source,
    output: str,
    period: Period,
    groups: tuple[int, int],
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compare CTR between a control and a test group using five significance tests and a bootstrap.

    Writes ``units``, ``bootstrap``, ``bootstrap_histogram`` (CTR difference), ``ctr_histograms`` (per-user CTR),
    ``arm_histograms`` (each group's bootstrap and bucket CTR) and ``verdict`` (also returned).
    """
    units, experiments = _write_units(spark, feed, output, period, [groups])
    results = write_results(
        output,
        bootstrap=resampling.poisson_bootstrap(units, replicates, seed),
        ctr_histograms=scorecards.metric_histograms(
            units, experiments, ["ctr", "smoothed_ctr"]
        ),
        verdict=scorecards.method_comparison(units, experiments).drop(*EXPERIMENT_KEYS),
    )
    write_results(
        output,
        bootstrap_histogram=histogram(results["bootstrap"], "diff"),
        arm_histograms=resampling.arm_ctr_histograms(
            units, results["bootstrap"], experiments
        ),
    )
    return results["verdict"]


def run_linearized_test(
    spark: SparkSession,
    feed: Source,
    output: str,
    period: Period,
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Compare pairs of control and test groups on both linearized likes and raw CTR.

    Writes ``units`` and ``histograms``, in which the pairs are numbered from 1, and ``verdict`` (also returned).
    """
    units, experiments = _write_units(spark, feed, output, period, pairs)
    groups = experiments.table.select(*EXPERIMENT_KEYS, "control_group", "test_group")
    test_results = scorecards.linearization_comparison(units, experiments)
    return write_results(
        output,
        histograms=scorecards.metric_histograms(
            units, experiments, ["ctr", "linear_likes"]
        ),
        verdict=groups.join(test_results, list(EXPERIMENT_KEYS)).drop(*EXPERIMENT_KEYS),
    )["verdict"]


def run_scorecards(
    spark: SparkSession, feed: Source, experiments: Source, output: str
) -> DataFrame:
    """Build scorecards for every experiment in ``experiments`` from a single scan of the feed.

    Writes ``units``, ``groups``, ``welch_tests``, ``mann_whitney_tests``, ``histograms`` and
    ``verdicts`` (also returned).
    """
    experiment_defs = Experiments.from_table(read_experiments(spark, experiments))
    units = deliver(
        experiment_units(read_feed(spark, feed), experiment_defs), output, "units"
    )
    return write_results(
        output,
        groups=group_summary(units, experiment_defs),
        welch_tests=scorecards.welch_scorecard(units, experiment_defs),
        mann_whitney_tests=scorecards.mann_whitney_scorecard(units, experiment_defs),
        histograms=scorecards.metric_histograms(
            units, experiment_defs, ["ctr", "linear_likes"]
        ),
        verdicts=scorecards.method_comparison(units, experiment_defs),
    )["verdicts"]


def run_bootstrap(
    spark: SparkSession,
    feed: Source,
    experiments: Source,
    output: str,
    replicates: int = resampling.BOOTSTRAP_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's difference in pooled CTR.

    Writes ``units``, ``bootstrap`` (both arms' CTRs and their difference per replicate) and
    ``intervals`` (also returned).
    """
    experiment_defs = Experiments.from_table(read_experiments(spark, experiments))
    units = deliver(
        experiment_units(read_feed(spark, feed), experiment_defs), output, "units"
    )
    bootstrap = deliver(
        resampling.poisson_bootstrap(units, replicates, seed), output, "bootstrap"
    )
    return deliver(resampling.bootstrap_interval(units, bootstrap), output, "intervals")
