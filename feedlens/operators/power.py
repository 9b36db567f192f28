"""Power analysis for detecting the effect of an expected uplift in views on likes per user.

All operators take one row per user with ``views`` and ``likes`` from a baseline period.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.functions.events import one_if
from feedlens.functions.hashing import uniform
from feedlens.functions.ratios import floor_percent, integer_divide
from feedlens.functions.statistics import (
    SIGNIFICANCE_LEVEL,
    critical_z,
    normal_tail,
    variance,
)
from feedlens.operators.distributions import value_distribution
from feedlens.operators.frames import explode_literals, explode_variants
from feedlens.operators.replicates import count_users_by_cell, replicate_sums
from feedlens.operators.significance import welch_from_moments

POWER_REPLICATES = 20_000


@dataclass(frozen=True)
class Uplift:
    """Treatment effect: a user with at least ``min_views`` gets one of ``gains`` extra views with probability ``chance``."""

    min_views: int = 50
    chance: float = 0.9
    gains: tuple[int, ...] = (1, 2)

    def __post_init__(self) -> None:
        if not 0 <= self.chance <= 1 or not self.gains or min(self.gains) < 1:
            raise ValueError(
                "an uplift needs a chance from 0 to 1 and at least one positive gain"
            )

    def outcomes(self) -> dict[int, float]:
        """Map each possible number of extra views for an eligible user to its probability."""
        weights = {
            gain: self.gains.count(gain) / len(self.gains) for gain in self.gains
        }
        return {0: 1 - self.chance} | {
            gain: self.chance * weight for gain, weight in weights.items()
        }

    def moment(self, order: int) -> float:
        return sum(
            gain**order * probability for gain, probability in self.outcomes().items()
        )

    def extra_likes(self, ctr: float) -> list[float]:
        """Return the probabilities of 0, 1, ... extra likes for an eligible user with the given CTR."""
        return [
            sum(
                probability
                * math.comb(gain, likes)
                * ctr**likes
                * (1 - ctr) ** (gain - likes)
                for gain, probability in self.outcomes().items()
                if gain >= likes
            )
            for likes in range(max(self.gains) + 1)
        ]


def apply_uplift(
    users: DataFrame, uplift: Uplift = Uplift(), seed: int = 0
) -> DataFrame:
    """Simulate the uplift on observed users, adding ``eligible``, ``extra_views`` and ``views_after``."""
    is_eligible = F.col("views") >= uplift.min_views
    uniform_draw = uniform(seed, "user_id")
    gain_index = F.floor(
        uniform(seed, "user_id", F.lit("gain")) * len(uplift.gains)
    ).cast("int")
    extra_views = F.when(
        is_eligible & (uniform_draw < uplift.chance),
        F.lit(list(uplift.gains))[gain_index],
    ).otherwise(0)
    return users.withColumns(
        {
            "eligible": is_eligible,
            "extra_views": extra_views,
            "views_after": F.col("views") + extra_views,
        }
    )


def expected_views(users: DataFrame, uplift: Uplift = Uplift()) -> DataFrame:
    """Compute the exact distribution of views per user, with and without the uplift."""
    outcomes = {
        gain: {"probability": F.lit(float(p))} for gain, p in uplift.outcomes().items()
    }
    gain = F.col("gain")
    is_eligible = F.col("views") >= uplift.min_views
    return (
        value_distribution(users, "views")
        .select("*", explode_variants("gain", outcomes))
        .groupBy(
            (F.col("views") + F.when(is_eligible, gain).otherwise(0)).alias("views")
        )
        .agg(
            F.sum(F.when(gain == 0, F.col("p")).otherwise(0.0)).alias("control_share"),
            F.sum(F.col("p") * F.col("probability")).alias("test_share"),
        )
    )


def likes_moments(
    users: DataFrame, uplift: Uplift = Uplift(), thresholds: Sequence[int] = ()
) -> DataFrame:
    """Compute the exact mean and variance of likes per user in both arms, one row per ``min_views``.

    Likes are Binomial(V, C). V is a random user's views; C is, independently, the CTR of a random
    user with views, floored to a whole percent and capped at 1. If given, ``thresholds`` lists the
    values to evaluate instead of ``uplift.min_views``.
    """
    thresholds = thresholds or [uplift.min_views]
    views = F.col("views")
    rate = F.when(views > 0, F.least(floor_percent("likes", "views"), F.lit(100)) / 100)
    eligibility_aggs = {
        threshold: {
            "eligible": F.avg(one_if(views >= threshold)),
            "eligible_views": F.avg(views * one_if(views >= threshold)),
        }
        for threshold in thresholds
    }
    baseline = users.agg(
        F.count("*").alias("users"),
        F.avg(views).alias("views_mean"),
        variance(views, population=True).alias("views_var"),
        F.avg(rate).alias("rate_mean"),
        variance(rate, population=True).alias("rate_var"),
        F.avg(rate * (1 - rate)).alias("trial_var"),
        explode_variants("min_views", eligibility_aggs),
    )
    views_mean = F.col("views_mean")
    views_var = F.col("views_var")
    rate_mean = F.col("rate_mean")
    rate_var = F.col("rate_var")
    eligible_share = F.col("eligible")

    def likes_variance(mean: Column, var: Column) -> Column:
        return (
            mean * F.col("trial_var")
            + var * (rate_var + rate_mean**2)
            + mean**2 * rate_var
        )

    gain_mean = uplift.moment(1) * eligible_share
    gain_var = uplift.moment(2) * eligible_share - gain_mean**2
    covariance = uplift.moment(1) * (
        F.col("eligible_views") - views_mean * eligible_share
    )
    return baseline.select(
        "min_views",
        "users",
        (views_mean * rate_mean).alias("control_mean"),
        likes_variance(views_mean, views_var).alias("control_var"),
        ((views_mean + gain_mean) * rate_mean).alias("test_mean"),
        likes_variance(
            views_mean + gain_mean, views_var + gain_var + 2 * covariance
        ).alias("test_var"),
        (gain_mean * rate_mean).alias("effect"),
    )


def _standardized_effect() -> Column:
    """Return the effect divided by its standard error at a group size of one."""
    return F.try_divide("effect", F.sqrt(F.col("control_var") + F.col("test_var")))


def with_power(
    moments: DataFrame, group_size: ColumnOrName, significance: float
) -> DataFrame:
    """Add ``group_size`` and the ``power`` of a two-sided test at that size to ``likes_moments``."""
    noncentrality = _standardized_effect() * F.sqrt(F.nullifzero("group_size"))
    z = critical_z(significance)
    return moments.withColumn("group_size", to_column(group_size)).withColumn(
        "power", normal_tail(z - noncentrality) + normal_tail(z + noncentrality)
    )


def even_split_power(
    users: DataFrame,
    uplift: Uplift = Uplift(),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute the power of an experiment with a 50/50 split of the baseline audience."""
    group_size = integer_divide("users", F.lit(2))
    return with_power(likes_moments(users, uplift), group_size, significance).select(
        "users",
        "group_size",
        "control_mean",
        "control_var",
        "test_mean",
        "test_var",
        "power",
    )


def power_curve(
    users: DataFrame,
    group_sizes: Sequence[int],
    uplift: Uplift = Uplift(),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute the power at each candidate group size."""
    moments_by_size = likes_moments(users, uplift).withColumn(
        "size", explode_literals(group_sizes)
    )
    return with_power(moments_by_size, F.col("size").cast("long"), significance).select(
        "group_size", "power"
    )


def required_noncentrality(power: float, significance: float) -> float:
    """Use bisection to find the effect, in standard errors, at which a two-sided test reaches ``power``."""
    normal, z = NormalDist(), critical_z(significance)
    low, high = 0.0, z + normal.inv_cdf(power)
    while low < (middle := (low + high) / 2) < high:
        meets_target = normal.cdf(middle - z) + normal.cdf(-middle - z) >= power
        low, high = (low, middle) if meets_target else (middle, high)
    return max(high, 0.0)


def sample_size_search(
    users: DataFrame,
    thresholds: Sequence[int],
    target_percents: Sequence[int],
    uplift: Uplift = Uplift(),
    significance: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Find the minimum group size for each power target, or null if the uplift has no effect."""
    targets = {
        percent: {"shift": F.lit(required_noncentrality(percent / 100, significance))}
        for percent in target_percents
    }
    moments = likes_moments(users, uplift, thresholds).select(
        "*", explode_variants("target_percent", targets)
    )
    required_size = F.when(
        _standardized_effect() > 0,
        F.greatest(F.ceil((F.col("shift") / _standardized_effect()) ** 2), F.lit(1)),
    )
    return with_power(moments, required_size, significance).select(
        "min_views", "target_percent", "group_size", "power"
    )


# User count, sum of likes and sum of squared likes for the control group, the test group without
# the uplift ("plain") and the test group with the uplift ("lifted").
_TOTALS = ("users", "likes", "squares")
_SPLIT_SUMS = [
    f"{group}_{total}" for group in ("control", "plain", "lifted") for total in _TOTALS
]


def _split_sums(
    cells: DataFrame, uplift: Uplift, replicates: int, seed: int
) -> DataFrame:
    def simulate_splits(
        rng: np.random.Generator, user_count: int, views: float, likes: float
    ) -> np.ndarray:
        test_counts = rng.binomial(user_count, 0.5, replicates)
        probabilities = np.clip(
            uplift.extra_likes(min(1.0, likes / views) if views else 0.0), 0, 1
        )
        # One user's contribution to each total, given 0, 1, ... extra likes.
        contributions = (likes + np.arange(len(probabilities))) ** np.arange(
            len(_TOTALS)
        )[:, None]
        lifted_sums = np.einsum(
            "te,re->tr", contributions, rng.multinomial(test_counts, probabilities)
        )
        return np.concatenate(
            [
                contributions[:, :1] * (user_count - test_counts),
                contributions[:, :1] * test_counts,
                lifted_sums,
            ]
        )

    return replicate_sums(cells, ["tier"], simulate_splits, _SPLIT_SUMS, seed)


def empirical_power(
    users: DataFrame,
    thresholds: Sequence[int] = (),
    uplift: Uplift = Uplift(),
    replicates: int = POWER_REPLICATES,
    significance: float = SIGNIFICANCE_LEVEL,
    seed: int = 0,
) -> DataFrame:
    """Estimate power as the share of random user splits in which a t-test on likes detects the uplift.

    Unlike ``likes_moments``, this preserves the observed joint distribution of views and CTR and does
    not assume normality. The same splits are reused for all ``thresholds``.
    """
    thresholds = list(thresholds or [uplift.min_views])
    views = F.col("views")
    threshold = F.col("min_views")
    highest_threshold_met = F.greatest(
        F.lit(-1), *[F.when(views >= t, t) for t in thresholds]
    )
    cells = count_users_by_cell(
        users.withColumn("tier", highest_threshold_met), ["tier"]
    )
    splits = _split_sums(cells, uplift, replicates, seed)

    def sum_test_arm(total: str) -> Column:
        lifted = F.when(F.col("tier") >= threshold, F.col(f"lifted_{total}"))
        return F.sum(lifted.otherwise(F.col(f"plain_{total}")))

    def compute_moments(
        arm: str, n: Column, total: Column, sum_squares: Column
    ) -> list[Column]:
        return [
            n.alias(f"n_{arm}"),
            F.try_divide(total, n).alias(f"{arm}_mean"),
            F.try_divide(n * sum_squares - total * total, n * (n - 1)).alias(
                f"{arm}_var"
            ),
        ]

    test_results = welch_from_moments(
        splits.withColumn("min_views", explode_literals(thresholds))
        .groupBy("min_views", "replicate")
        .agg(
            *compute_moments(
                "control", *[F.sum(f"control_{total}") for total in _TOTALS]
            ),
            *compute_moments("test", *[sum_test_arm(total) for total in _TOTALS]),
        )
    )
    detections = test_results.groupBy("min_views").agg(
        F.count_if(F.col("p") < significance).alias("hits")
    )
    eligibility_aggs = {
        t: {"eligible_users": F.zeroifnull(F.sum(F.when(views >= t, F.col("users"))))}
        for t in thresholds
    }
    return (
        cells.agg(
            explode_variants("min_views", eligibility_aggs),
            F.zeroifnull(F.sum("users")).alias("users"),
        )
        .join(detections, "min_views", "left")
        .select(
            "min_views",
            "users",
            "eligible_users",
            F.lit(replicates).alias("replicates"),
            (F.zeroifnull("hits") / replicates).alias("power"),
        )
    )
