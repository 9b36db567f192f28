"""Validate sampling and resampling-based tests against exact enumeration and unit-level simulation."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import resampling, sampling
from feedlens.operators.frames import create_local_df
from feedlens.queries import experiments, experiments_sql, planning
from tests.support import rows, run_sql, make_units_df


def generate_random_arm(seed, size, rate=0.2):
    rng = np.random.default_rng(seed)
    views = rng.geometric(0.1, size) - 1
    return list(zip(rng.binomial(views, rate), views))


def reorder_rows(df):
    return df.repartition(5).sortWithinPartitions(F.desc("user_id"))


def reference_mann_whitney_p(control, test):
    pooled = [*control, *test]
    pair_count = len(control) * len(test)
    n = len(pooled)
    u = sum((a > b) + (a == b) / 2 for a in control for b in test)
    variance = (
        pair_count
        / 12
        * (n + 1 - sum(t**3 - t for t in Counter(pooled).values()) / (n * (n - 1)))
    )
    return (
        min(1, math.erfc((abs(u - pair_count / 2) - 0.5) / math.sqrt(2 * variance)))
        if variance > 1e-9
        else None
    )


def test_subsamples_are_complete_distinct_uniform_and_deterministic(spark):
    units, experiments_df = make_units_df(
        spark, generate_random_arm(1, 40) + [(3, 0)], generate_random_arm(2, 25)
    )
    viewer_ctrs = {
        (group, user): ctr
        for group, user, ctr in rows(units.dropna(), "exp_group", "user_id", "ctr")
    }
    arm_sizes = Counter(group for group, _ in viewer_ctrs)
    sample_size = min(arm_sizes.values()) // 2
    sizes = sampling.sample_sizes(units, experiments_df)
    columns = ("replicate", "exp_group", "draw", "user_id", "ctr")
    sampled_rows = rows(sampling.subsamples(units, sizes, 2_000, seed=1), *columns)

    assert [row[:3] for row in sampled_rows] == list(
        product(range(1, 2_001), (0, 1), range(1, sample_size + 1))
    )
    assert len(
        {(replicate, group, user) for replicate, group, _, user, _ in sampled_rows}
    ) == len(sampled_rows)
    assert {
        (group, user): ctr for _, group, _, user, ctr in sampled_rows
    } == viewer_ctrs
    for (group, _), draw_count in Counter(
        (group, user) for _, group, _, user, _ in sampled_rows
    ).items():
        assert draw_count / 2_000 == pytest.approx(
            sample_size / arm_sizes[group], abs=0.05
        )
    assert (
        rows(sampling.subsamples(reorder_rows(units), sizes, 2_000, seed=1), *columns)
        == sampled_rows
    )
    assert (
        rows(sampling.subsamples(units, sizes, 2_000, seed=2), *columns) != sampled_rows
    )


def test_replicate_p_values_match_reference_on_same_subsamples(unhelpful_spark):
    units, experiments_df = make_units_df(
        unhelpful_spark,
        [(0, 2)] * 5 + [(1, 2), (2, 4)],
        [(0, 1)] * 5 + [(1, 2), (3, 2)],
    )
    sizes = sampling.sample_sizes(units, experiments_df)
    samples = {}
    for replicate, group, ctr in rows(
        sampling.subsamples(units, sizes, 200, 4), "replicate", "exp_group", "ctr"
    ):
        samples.setdefault(replicate, ([], []))[group].append(ctr)
    expected = {
        replicate: reference_mann_whitney_p(*arms)
        for replicate, arms in samples.items()
    }
    assert None in expected.values()
    assert dict(
        rows(resampling.aa_p_values(units, sizes, 200, seed=4), "replicate", "p")
    ) == pytest.approx(expected)


def test_rejection_rate_matches_full_enumeration(spark):
    control = [(n, 10) for n in (0, 1, 1, 2, 3, 4, 5, 8)]
    test = [(n, 10) for n in (2, 4, 5, 6, 6, 7, 9, 9)]
    subsets = [
        combinations([likes / views for likes, views in arm], 4)
        for arm in (control, test)
    ]
    exact_rate = np.mean(
        [reference_mann_whitney_p(a, b) <= 0.05 for a, b in product(*subsets)]
    )
    units, experiments_df = make_units_df(spark, control, test)
    sizes = sampling.sample_sizes(units, experiments_df)
    result = resampling.false_positive_rate(
        resampling.aa_p_values(units, sizes), sizes, 0.05
    ).first()
    assert (
        result.control_users,
        result.test_users,
        result.sample_size,
        result.replicates,
    ) == (8, 8, 4, 10_000)
    assert result.significant_percent / 100 == pytest.approx(
        exact_rate, abs=4 * math.sqrt(exact_rate * (1 - exact_rate) / 10_000)
    )


@pytest.mark.parametrize("test", ["mann_whitney", "welch"])
def test_identical_arms_give_uniform_p_values(spark, test):
    arm = generate_random_arm(3, 6_000)
    units, experiments_df = make_units_df(spark, arm, arm)
    sizes = sampling.sample_sizes(units, experiments_df, wanted=60)
    p_values = resampling.aa_p_values(units, sizes, 4_000, test)
    assert rows(
        resampling.p_value_histogram(p_values, sizes, bins=5), "bin", "hits"
    ) == [(bin_index, pytest.approx(800, abs=110)) for bin_index in range(5)]


def test_bootstrap_matches_unit_level_poisson_weighting(spark):
    arms = generate_random_arm(4, 300) + [(5, 0)], generate_random_arm(
        5, 200, rate=0.25
    )
    rng = np.random.default_rng(0)
    totals = [rng.poisson(1, (20_000, len(arm))) @ np.array(arm) for arm in arms]
    reference_diffs = (
        totals[0][:, 0] / totals[0][:, 1] - totals[1][:, 0] / totals[1][:, 1]
    )
    units, _ = make_units_df(spark, *arms)
    replicates = resampling.poisson_bootstrap(units)
    interval = resampling.bootstrap_interval(units, replicates).first()

    assert (interval.replicates, interval.valid_replicates) == (2_000, 2_000)
    assert 0.012 < np.mean(reference_diffs <= interval.ci_low) < 0.04
    assert 0.455 < np.mean(reference_diffs <= interval.median_diff) < 0.545
    assert 0.96 < np.mean(reference_diffs <= interval.ci_high) < 0.988
    assert rows(resampling.poisson_bootstrap(reorder_rows(units))) == rows(replicates)


def test_replicates_with_zero_views_in_either_arm_are_invalid(spark):
    units, _ = make_units_df(spark, [(1, 4)], [(1, 4)])
    interval = resampling.bootstrap_interval(
        units, resampling.poisson_bootstrap(units)
    ).first()
    assert interval.valid_replicates / 2_000 == pytest.approx(
        (1 - math.exp(-1)) ** 2, abs=0.045
    )
    assert (interval.observed_diff, interval.ci_low, interval.ci_high) == (0, 0, 0)


@pytest.mark.parametrize("scale", [1, 10**12])
def test_weighted_sample_frequencies_are_proportional_to_weights(spark, scale):
    weights = {1: 0, 2: 1, 3: 1, 4: 3, 5: 5, 6: 10, 7: None}
    users = create_local_df(
        spark,
        [(u, w and w * scale) for u, w in weights.items()],
        "user_id long, views long",
    )
    sampled_rows = rows(
        sampling.weighted_sample(users, "user_id", "views", 20_000, seed=1)
    )
    assert [draw for draw, _, _ in sampled_rows] == list(range(1, 20_001))
    frequencies = {
        key: count / 20_000
        for key, count in Counter(row[1:] for row in sampled_rows).items()
    }
    assert frequencies == pytest.approx(
        {(u, w * scale): w / 20 for u, w in weights.items() if w}, abs=0.015
    )
    assert (
        rows(
            sampling.weighted_sample(
                reorder_rows(users), "user_id", "views", 20_000, seed=1
            )
        )
        == sampled_rows
    )


@pytest.mark.parametrize("tables", ["realistic_tables", "awkward_tables", "empty_logs"])
def test_standard_queries_return_expected_shape(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    aa_result = experiments.aa_test_job(spark, data_dir).first()
    assert (
        aa_result.sample_size == min(aa_result.control_users, aa_result.test_users) // 2
    )
    assert aa_result.replicates == 10_000 and 0 <= aa_result.significant_percent < 25
    assert (
        experiments.group_subsamples(spark, data_dir).count()
        == 12 * aa_result.sample_size
    )

    bin_totals = (
        experiments.aa_pvalue_histogram(spark, data_dir)
        .groupBy("experiment_id")
        .agg(F.count("*"), F.sum("hits"))
    )
    aa_experiments = run_sql(
        "SELECT experiment_id FROM experiments WHERE kind = 'aa' ORDER BY 1", data_dir
    )
    assert rows(bin_totals) == [
        (experiment_id, 100, 10_000) for experiment_id in aa_experiments[0].to_pylist()
    ]

    expected_diffs = run_sql(
        f"SELECT experiment_id, control_ctr - test_ctr AS d FROM ({experiments_sql.CTR_SCORECARD_SQL}) WHERE d IS NOT NULL",
        data_dir,
    )
    observed_diffs = rows(
        experiments.poisson_bootstrap_interval(spark, data_dir),
        "experiment_id",
        "observed_diff",
    )
    assert dict(observed_diffs) == pytest.approx(
        dict(zip(*expected_diffs.to_pydict().values()))
    )

    viewer_count = sum(
        users
        for views, users in rows(
            planning.views_distribution(spark, data_dir), "views", "users"
        )
        if views
    )
    assert planning.weighted_sample(spark, data_dir).count() == viewer_count // 2
