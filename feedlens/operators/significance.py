"""Two-sample significance tests, computed for any number of groups at once.

The input has one row per unit, with the boolean columns ``is_control`` and ``is_test``. Tests are
two-sided, differences are control minus test, and null values are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column, sum_columns
from feedlens.functions.statistics import normal_tail, student_t_p_value, variance
from feedlens.operators.ranking import value_block

ARMS = ("control", "test")
ARM_FLAGS = ("is_control", "is_test")


def in_arm(arm: str, value: ColumnOrName) -> Column:
    """Return ``value`` for rows in the given arm, and null otherwise."""
    return F.when(F.col(f"is_{arm}"), to_column(value))


def arm_moments(value: ColumnOrName) -> list[Column]:
    """Build count, mean and variance aggregates for each arm, e.g. ``n_test``, ``test_mean``, ``test_var``."""
    moments = []
    for arm in ARMS:
        arm_values = in_arm(arm, value)
        moments += [
            F.count(arm_values).alias(f"n_{arm}"),
            F.avg(arm_values).alias(f"{arm}_mean"),
            variance(arm_values).alias(f"{arm}_var"),
        ]
    return moments


def welch_from_moments(moments: DataFrame) -> DataFrame:
    """Add Welch's t-test columns ``mean_diff``, ``t``, ``df`` and ``p`` to the ``arm_moments`` aggregates.

    The test is undefined (null) if either arm has fewer than two values or both have zero variance.
    """
    n_control = F.col("n_control")
    n_test = F.col("n_test")
    control_se_sq = F.try_divide("control_var", n_control)
    test_se_sq = F.try_divide("test_var", n_test)
    diff_var = F.when(
        (n_control > 1) & (n_test > 1) & (control_se_sq + test_se_sq > 0),
        control_se_sq + test_se_sq,
    )
    mean_diff = F.col("control_mean") - F.col("test_mean")
    inverse_dof = F.try_divide(
        (control_se_sq / diff_var) ** 2, n_control - 1
    ) + F.try_divide((test_se_sq / diff_var) ** 2, n_test - 1)
    return moments.withColumns(
        {
            "mean_diff": mean_diff,
            "t": mean_diff / F.sqrt(diff_var),
            "df": 1 / inverse_dof,
        }
    ).withColumn("p", student_t_p_value("t", "df"))


def welch_test(
    units: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Run Welch's unequal-variance t-test per group, computing the extra ``beside`` aggregates in the same pass."""
    return welch_from_moments(units.groupBy(*by).agg(*arm_moments(value), *beside))


def _merge_runs(runs: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Merge the partial U statistics of sorted runs, counting each control value against test values in lower runs."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_test_below = F.coalesce(F.sum("n_test").over(preceding_window), F.lit(0)).cast(
        "double"
    )
    return (
        runs.withColumn("u", F.col("u") + F.col("n_control") * n_test_below)
        .groupBy(*keys)
        .agg(*sum_columns("n_control", "n_test", "u", "ties"))
    )


def mann_whitney_from_counts(counts: DataFrame) -> DataFrame:
    """Add the p-value ``p``, computed from ``n_control``, ``n_test``, ``u`` and ``ties`` (the sum of t^3 - t).

    Uses the normal approximation with tie and continuity corrections. ``u`` and ``p`` are null if
    either arm is empty; ``p`` is also null if all values are tied.
    """
    n_pairs = F.nullifzero(F.col("n_control").cast("double") * F.col("n_test"))
    n = (F.col("n_control") + F.col("n_test")).cast("double")
    variance_factor = F.try_divide(n * n * n - n - F.col("ties"), n * (n - 1))
    u_stddev = F.sqrt(n_pairs * F.when(variance_factor > 0, variance_factor) / 12)
    z = F.greatest(F.abs(F.col("u") - n_pairs / 2) - 0.5, F.lit(0.0)) / u_stddev
    return counts.withColumns(
        {"u": F.when(n_pairs.isNotNull(), F.col("u")), "p": 2 * normal_tail(z)}
    ).drop("ties")


def mann_whitney(
    units: DataFrame, value: ColumnOrName, by: Sequence[str] = (), bounded: bool = False
) -> DataFrame:
    """Run the Mann-Whitney U test per group.

    ``u`` counts the pairs in which the control value is greater, plus half the tied pairs. It is
    aggregated by distinct value, then by value block, then by group, so no task sorts a whole group.
    Set ``bounded`` to skip the block stage when group size is bounded, as with fixed-size samples.
    """
    tie_size = (F.col("n_control") + F.col("n_test")).cast("double")
    value_counts = (
        units.filter(to_column(value).isNotNull())
        .groupBy(*by, to_column(value).alias("_value"))
        .agg(*[F.count_if(f"is_{arm}").alias(f"n_{arm}") for arm in ARMS])
        .withColumns(
            {
                "_block": value_block("_value"),
                "u": F.col("n_control") / 2 * F.col("n_test"),
                "ties": tie_size * tie_size * tie_size - tie_size,
            }
        )
    )
    if bounded:
        return mann_whitney_from_counts(_merge_runs(value_counts, by, "_value"))
    block_counts = _merge_runs(value_counts, [*by, "_block"], "_value")
    return mann_whitney_from_counts(_merge_runs(block_counts, by, "_block"))
