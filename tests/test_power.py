import math
from collections import Counter
from itertools import product
from statistics import NormalDist

import numpy as np
import pytest

from feedlens.operators import power
from feedlens.operators.frames import create_local_df
from feedlens.operators.power import Uplift
from feedlens.queries import planning
from tests.support import rows

# (views, likes) per user, including one user with no views and one with more likes than views.
USERS = [(0, 2), (3, 5), (7, 1), (12, 0), (31, 9), (50, 11), (100, 29)]


def make_users_df(spark, views_and_likes):
    records = [
        (user, int(views), int(likes))
        for user, (views, likes) in enumerate(views_and_likes)
    ]
    return create_local_df(spark, records, "user_id long, views long, likes long")


def reference_moments(min_views):
    """Return the mean and variance of likes by enumerating every user, view uplift, CTR and like count."""
    ctrs = [min(100 * likes // views, 100) / 100 for views, likes in USERS if views]
    likes_pmf = Counter()
    for (views, _), (extra_views, uplift_prob), ctr in product(
        USERS, [(0, 0.1), (1, 0.45), (2, 0.45)], ctrs
    ):
        trials = views + extra_views * (views >= min_views)
        for likes in range(trials + 1):
            binomial_prob = (
                math.comb(trials, likes) * ctr**likes * (1 - ctr) ** (trials - likes)
            )
            likes_pmf[likes] += uplift_prob * binomial_prob / len(USERS) / len(ctrs)
    mean = sum(likes * prob for likes, prob in likes_pmf.items())
    return mean, sum((likes - mean) ** 2 * prob for likes, prob in likes_pmf.items())


def reference_power(min_views, group_size):
    (control_mean, control_var), (test_mean, test_var) = reference_moments(
        math.inf
    ), reference_moments(min_views)
    noncentrality = (test_mean - control_mean) * math.sqrt(
        group_size / (control_var + test_var)
    )
    z = 1.959963984540054
    return NormalDist().cdf(noncentrality - z) + NormalDist().cdf(-noncentrality - z)


def test_moments_and_power_match_full_enumeration(spark):
    expected = (
        7,
        3,
        *reference_moments(math.inf),
        *reference_moments(50),
        reference_power(50, 3),
    )
    assert rows(power.even_split_power(make_users_df(spark, USERS))) == [
        pytest.approx(expected)
    ]


def test_sample_size_search_returns_minimum_size_for_target_power(spark):
    results = rows(
        power.sample_size_search(make_users_df(spark, USERS), (10, 50, 500), (80, 95))
    )
    assert [row[:2] for row in results] == list(product((10, 50, 500), (80, 95)))
    for min_views, target_percent, group_size, achieved_power in results[:4]:
        assert (
            reference_power(min_views, group_size - 1)
            < target_percent / 100
            <= achieved_power
        )
        assert achieved_power == pytest.approx(
            reference_power(min_views, group_size), abs=1e-10
        )
    assert [row[2:] for row in results[4:]] == [(None, None)] * 2


def test_uplift_applies_only_to_eligible_users_with_expected_probabilities(spark):
    users = make_users_df(spark, [(49, 0)] * 100 + [(50, 0)] * 10_000)
    results = rows(
        power.apply_uplift(users), "user_id", "eligible", "extra_views", "views_after"
    )
    assert Counter(row[1:] for row in results) == pytest.approx(
        {
            (False, 0, 49): 100,
            (True, 0, 50): 1_000,
            (True, 1, 51): 4_500,
            (True, 2, 52): 4_500,
        },
        rel=0.1,
    )
    assert (
        rows(
            power.apply_uplift(users.repartition(7)),
            "user_id",
            "eligible",
            "extra_views",
            "views_after",
        )
        == results
    )


def test_zero_probability_uplift_is_noop(spark):
    assert rows(
        power.apply_uplift(make_users_df(spark, [(99, 1)]), Uplift(chance=0)),
        "views_after",
    ) == [(99,)]
    with pytest.raises(ValueError, match="chance"):
        Uplift(chance=1.5)


def simulate_user_level_power(views, likes, min_views, replicates):
    rng = np.random.default_rng(1)
    shape = (replicates, len(views))
    is_test = rng.random(shape) < 0.5
    extra_views = (
        rng.choice(3, shape, p=[0.1, 0.45, 0.45]) * is_test * (views >= min_views)
    )
    simulated_likes = likes + rng.binomial(
        extra_views, np.minimum(1, likes / np.maximum(views, 1))
    )
    arms = [np.ma.array(simulated_likes, mask=mask) for mask in (is_test, ~is_test)]
    mean_vars = [arm.var(1, ddof=1) / arm.count(1) for arm in arms]
    dof = sum(mean_vars) ** 2 / sum(
        mean_var**2 / (arm.count(1) - 1) for mean_var, arm in zip(mean_vars, arms)
    )
    z = NormalDist().inv_cdf(0.975)
    t_critical = z + (z**3 + z) / (4 * dof)
    return np.mean(
        abs(arms[0].mean(1) - arms[1].mean(1)) > t_critical * np.sqrt(sum(mean_vars))
    )


def test_empirical_power_matches_user_level_simulation(spark):
    rng = np.random.default_rng(0)
    views = rng.geometric(0.25, 300) - 1
    likes = rng.binomial(views, 0.4) + (rng.random(300) < 0.05)
    users = make_users_df(spark, zip(views, likes))
    results = rows(power.empirical_power(users, (1, 4, 1_000)))
    for min_views, user_count, eligible_count, replicates, estimated_power in results:
        assert (user_count, eligible_count, replicates) == (
            300,
            (views >= min_views).sum(),
            20_000,
        )
        assert estimated_power == pytest.approx(
            simulate_user_level_power(views, likes, min_views, 20_000), abs=0.016
        )
    assert (
        results[0][-1]
        > results[1][-1]
        > results[2][-1]
        == pytest.approx(0.05, abs=0.008)
    )
    assert rows(power.empirical_power(users.repartition(5), (1, 4, 1_000))) == results


@pytest.mark.parametrize("tables", ["realistic_tables", "awkward_tables", "empty_logs"])
def test_standard_queries_use_same_user_population(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    views = [
        count for (count,) in rows(planning.uplift_what_if(spark, data_dir), "views")
    ]
    eligibility = rows(
        planning.empirical_power(spark, data_dir),
        "min_views",
        "users",
        "eligible_users",
    )
    assert eligibility == [
        (min_views, len(views), sum(count >= min_views for count in views))
        for min_views in (1, 10, 50)
    ]
    sizes = rows(
        planning.sample_size_search(spark, data_dir), "min_views", "group_size"
    )
    assert len(sizes) == 9
    assert all(
        (size is None) == (max(views, default=0) < min_views)
        for min_views, size in sizes
    )
