"""A/A and A/B test queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.lineage import materialize, new_scratch_dir
from feedlens.operators import experiments, resampling, sampling, scorecards
from feedlens.operators.distributions import density
from feedlens.operators.experiments import EXPERIMENT_KEYS, GROUP_KEYS, Experiments
from feedlens.operators.filters import filter_slice
from feedlens.operators.ranking import midranks
from feedlens.operators.significance import ARM_FLAGS, ARMS
from feedlens.plans import experiments as jobs
from feedlens.queries import dataset
from feedlens.queries.dataset import BASELINE_WEEK, EXPERIMENT_WEEK, feed

# (control, treatment) group IDs for the A/A test and the two ranking experiments.
UNTREATED_GROUPS = (2, 3)
RANKING_GROUPS = (1, 2)
SECOND_RANKING_GROUPS = (0, 3)


def _load_units(spark: SparkSession, folder: str) -> tuple[DataFrame, Experiments]:
    experiment_defs = dataset.experiments(spark, folder)
    return (
        experiments.experiment_units(feed(spark, folder), experiment_defs),
        experiment_defs,
    )


def _sampling_frame(
    spark: SparkSession, folder: str, listed: Experiments
) -> tuple[DataFrame, DataFrame]:
    units = materialize(experiments.experiment_units(feed(spark, folder), listed))
    return units, sampling.sample_sizes(units, listed)


def aa_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the CTR false positive rate from 10,000 subsample pairs of two untreated groups."""
    output_dir = new_scratch_dir(spark, "aa-test")
    return jobs.run_aa_test(
        spark, feed(spark, folder), output_dir, BASELINE_WEEK, UNTREATED_GROUPS
    )


def ab_test_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run five significance tests on CTR for the ranking experiment."""
    output_dir = new_scratch_dir(spark, "ab-test")
    return jobs.run_ab_test(
        spark, feed(spark, folder), output_dir, EXPERIMENT_WEEK, RANKING_GROUPS
    )


def linearized_ab_job(spark: SparkSession, folder: str) -> DataFrame:
    """Test both ranking experiments on linearized likes and raw CTR."""
    output_dir = new_scratch_dir(spark, "linearized-test")
    group_pairs = [SECOND_RANKING_GROUPS, RANKING_GROUPS]
    return jobs.run_linearized_test(
        spark, feed(spark, folder), output_dir, EXPERIMENT_WEEK, group_pairs
    )


def experiment_units(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views, likes and CTR per experiment, group and user."""
    units, _ = _load_units(spark, folder)
    return units.drop(*ARM_FLAGS)


def experiment_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize group size, totals and CTR for both arms of each experiment."""
    return experiments.group_summary(*_load_units(spark, folder))


def experiment_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build histograms of CTR and linearized likes for both groups of each experiment."""
    return scorecards.metric_histograms(
        *_load_units(spark, folder), ["ctr", "linear_likes"]
    )


def ctr_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of per-user CTR for each experiment group."""
    units, experiment_defs = _load_units(spark, folder)
    return density(
        units, "ctr", GROUP_KEYS, max_groups=len(ARMS) * experiment_defs.count
    )


def ctr_midranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank units by CTR within each experiment, averaging tied ranks."""
    units, _ = _load_units(spark, folder)
    return midranks(units.select(*GROUP_KEYS, "user_id", "ctr"), "ctr", EXPERIMENT_KEYS)


def smoothed_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each unit's CTR by shrinking it towards the group CTR."""
    adjusted_units = experiments.with_adjusted_metrics(*_load_units(spark, folder))
    return adjusted_units.select(
        *GROUP_KEYS, "user_id", "ctr", "group_ctr", "smoothed_ctr"
    )


def linearized_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each unit's linearized likes: actual likes minus those expected at the control CTR."""
    adjusted_units = experiments.with_adjusted_metrics(*_load_units(spark, folder))
    return adjusted_units.select(
        *GROUP_KEYS, "user_id", "views", "likes", "control_ctr", "linear_likes"
    )


def welch_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test on five per-user metrics for each experiment."""
    return scorecards.welch_scorecard(*_load_units(spark, folder))


def mann_whitney_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Mann-Whitney U test on views, likes and CTR for each experiment."""
    return scorecards.mann_whitney_scorecard(*_load_units(spark, folder))


def ctr_test_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the p-values of five CTR significance tests for each experiment."""
    units, experiment_defs = _load_units(spark, folder)
    return scorecards.method_comparison(materialize(units), experiment_defs)


def bucket_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute user counts and pooled CTR for the 50 hash buckets of each experiment group."""
    units, _ = _load_units(spark, folder)
    return experiments.unit_buckets(units).drop(*ARM_FLAGS)


def bucket_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the t-test and the Mann-Whitney U test on bucket CTRs for each experiment."""
    experiment_defs = dataset.experiments(spark, folder)
    buckets = materialize(experiments.bucket_ctr(feed(spark, folder), experiment_defs))
    return scorecards.bucket_tests(buckets, experiment_defs)


def split_balance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each experiment for sample ratio mismatch and count users who appear in both groups."""
    return scorecards.split_balance(
        feed(spark, folder), dataset.experiments(spark, folder)
    )


def segment_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Test for CTR differences within each OS, source, country and gender segment."""
    return scorecards.segment_effects(
        feed(spark, folder), dataset.experiments(spark, folder)
    )


def experiment_daily_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative test results by day for each experiment."""
    return scorecards.daily_progress(
        feed(spark, folder), dataset.experiments(spark, folder)
    )


def messenger_guardrail_test(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each feed experiment changed the number of messages sent per user."""
    logs = dataset.read_logs(spark, folder)
    return scorecards.messenger_guardrail(*logs, dataset.experiments(spark, folder))


def poisson_bootstrap_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each experiment's difference in pooled CTR."""
    experiments_df = dataset.experiment_table(spark, folder)
    output_dir = new_scratch_dir(spark, "bootstrap")
    return jobs.run_bootstrap(spark, feed(spark, folder), experiments_df, output_dir)


def group_subsamples(spark: SparkSession, folder: str) -> DataFrame:
    """Draw six random subsamples from each untreated group to inspect their CTR."""
    aa_experiments = Experiments.of_pairs(spark, BASELINE_WEEK, [UNTREATED_GROUPS])
    samples = sampling.subsamples(
        *_sampling_frame(spark, folder, aa_experiments), replicates=6, seed=0
    )
    return samples.select("replicate", "exp_group", "draw", "user_id", "ctr")


def aa_pvalue_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Build a histogram of 10,000 t-test p-values for each A/A experiment."""
    aa_experiments = Experiments.from_table(
        filter_slice(dataset.experiment_table(spark, folder), kind="aa")
    )
    units, sizes = _sampling_frame(spark, folder, aa_experiments)
    return resampling.p_value_histogram(
        resampling.aa_p_values(units, sizes, test="welch"), sizes
    )


def aa_pvalue_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of the A/A test's 10,000 p-values. The job also writes both groups' CTR histogram."""
    output_dir = new_scratch_dir(spark, "aa-test")
    jobs.run_aa_test(
        spark, feed(spark, folder), output_dir, BASELINE_WEEK, UNTREATED_GROUPS
    )
    return spark.read.parquet(f"{output_dir}/p_value_density")


def arm_ctr_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build 50-bin histograms of each arm's pooled CTR over 2,000 bootstrap replicates and over 50 user buckets."""
    units, experiment_defs = _load_units(spark, folder)
    units = materialize(units)
    return resampling.arm_ctr_histograms(
        units, materialize(resampling.poisson_bootstrap(units)), experiment_defs
    )
