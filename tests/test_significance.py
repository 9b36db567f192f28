import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import scorecards
from feedlens.operators.experiments import with_adjusted_metrics
from feedlens.operators.significance import mann_whitney, welch_test
from tests.support import rows, make_units_df

CONTROL = [(1, 10), (2, 10), (4, 20), (3, 10), (1, 4)]
TEST = [(3, 10), (8, 20), (5, 10), (2, 10), (6, 10)]


def test_statistics_match_worked_example(spark):
    units, experiments_df = make_units_df(spark, CONTROL, TEST)
    welch = {
        metric: stats
        for metric, *stats in rows(
            scorecards.welch_scorecard(units, experiments_df), "metric", "t", "df", "p"
        )
    }
    assert welch["ctr"] == pytest.approx([-2.432701, 5.678749, 0.053278], abs=1e-6)
    assert welch["smoothed_ctr"] == pytest.approx(
        [-3.746675, 5.606700, 0.010813], abs=1e-6
    )
    assert welch["linear_likes"] == pytest.approx(
        [-2.708566, 5.220064, 0.040504], abs=1e-6
    )
    assert rows(mann_whitney(units, "ctr"), "u", "p") == [
        pytest.approx((3.5, 0.071369), abs=1e-6)
    ]


def test_swapping_arms_preserves_p_values(spark):
    units, experiments_df = make_units_df(spark, CONTROL, TEST)
    swapped_units = units.withColumnsRenamed(
        {"is_control": "was_control", "is_test": "is_control", "was_control": "is_test"}
    )
    p_value_cols = ("ttest", "mann", "smoothed_ttest", "buc_ttest", "buc_mann")
    (expected,), (actual,) = (
        rows(scorecards.method_comparison(df, experiments_df), *p_value_cols)
        for df in (units, swapped_units)
    )
    assert actual == pytest.approx(expected)


def test_control_arm_linearized_likes_sum_to_zero(spark):
    adjusted = with_adjusted_metrics(*make_units_df(spark, [*CONTROL, (2, 0)], TEST))
    assert adjusted.filter("is_control").agg(F.sum("linear_likes")).first()[
        0
    ] == pytest.approx(0, abs=1e-12)


def test_u_statistic_matches_pairwise_comparison_count(spark):
    rng = np.random.default_rng(0)
    control, test = (
        list(zip(rng.integers(0, 9, size), rng.integers(1, 9, size)))
        for size in (150, 90)
    )
    expected_u = sum(
        (a * d > c * b) + (a * d == c * b) / 2 for a, b in control for c, d in test
    )
    assert rows(mann_whitney(make_units_df(spark, control, test)[0], "ctr"), "u") == [
        (expected_u,)
    ]


@pytest.mark.parametrize(
    ("control", "test", "has_t_test", "has_rank_test"),
    [
        ([(1, 3)] * 7, [(2, 6)] * 5, False, False),
        ([(1, 3)] * 7, [(1, 7)] * 5, False, True),
        ([(1, 3)] * 7, TEST, True, True),
        ([(1, 3)], TEST, False, True),
        ([(1, 0)], TEST, False, False),
    ],
)
def test_undefined_p_values_are_null(spark, control, test, has_t_test, has_rank_test):
    units = make_units_df(spark, control, test)[0].repartition(3)
    assert (welch_test(units, "ctr").first().p is not None) == has_t_test
    assert (mann_whitney(units, "ctr").first().p is not None) == has_rank_test


def test_mann_whitney_detects_bimodal_effect_missed_by_t_test(spark):
    control = [(19 + n % 3, 100) for n in range(600)]
    test = [(10, 100), (10, 100), (40, 100)] * 200
    result = scorecards.method_comparison(*make_units_df(spark, control, test)).first()
    assert result.ttest > 0.9
    assert result.mann < 1e-10
