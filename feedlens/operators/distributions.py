"""Distributions of per-user metrics: frequency tables, histograms and kernel density estimates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.functions.ratios import floor_percent, integer_divide
from feedlens.operators.frames import explode_range, repartition_by_keys
from feedlens.operators.joins import join_group_aggregates, salt, with_group_aggregates

# Prevents floating-point error from assigning a value on a bin edge to the lower bin.
EDGE_TOLERANCE = 1e-9

DENSITY_POINTS = 200


def value_distribution(
    df: DataFrame, value: str, by: Sequence[str] = (), max_groups: int | None = None
) -> DataFrame:
    """Return the ``users`` count per value, the group total ``all_users``, and their ratio ``p``."""
    counts = df.groupBy(*by, value).agg(F.count("*").alias("users"))
    total = F.sum("users").alias("all_users")
    return with_group_aggregates(counts, by, total, max_groups=max_groups).withColumn(
        "p", F.col("users") / F.col("all_users")
    )


def views_distribution(users: DataFrame) -> DataFrame:
    """Count users per number of views. ``group_size`` is the size of each group in a 50/50 split of all users."""
    group_size = integer_divide("all_users", F.lit(2)).alias("group_size")
    return (
        value_distribution(users, "views")
        .select("views", "users", "p", group_size)
        .orderBy("views")
    )


def ctr_distribution(users: DataFrame) -> DataFrame:
    """Count users per CTR, floored to a whole percent. Users with no views are excluded."""
    user_ctrs = users.filter(F.col("views") > 0).withColumn(
        "ctr_percent", floor_percent("likes", "views")
    )
    return value_distribution(user_ctrs, "ctr_percent").select(
        "ctr_percent", (F.col("ctr_percent") / 100).alias("ctr"), "users", "p"
    )


def bin_index(value: ColumnOrName, low: Column, high: Column, bins: int) -> Column:
    """Return the value's index among ``bins`` equal-width bins from ``low`` to ``high``; the last includes ``high``."""
    position = (
        F.try_divide(bins * (to_column(value) - low), high - low) + EDGE_TOLERANCE
    )
    return F.least(F.coalesce(F.floor(position), F.lit(0)), F.lit(bins - 1)).cast("int")


def histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    split: Sequence[str] = (),
    bins: int = 100,
    max_groups: int | None = None,
) -> DataFrame:
    """Return the row ``count`` of each non-empty ``bin``. Null values are skipped.

    Each ``by`` group has its own bins from ``low`` to ``high``. The ``split`` groups within it
    share those bins, so their histograms can be overlaid.
    """
    values = df.filter(F.col(value).isNotNull())
    bounds = F.min(value).alias("low"), F.max(value).alias("high")
    bin_col = bin_index(value, F.col("low"), F.col("high"), bins).alias("bin")
    with_bounds = with_group_aggregates(values, by, *bounds, max_groups=max_groups)
    return with_bounds.groupBy(*by, *split, bin_col, "low", "high").count()


def with_empty_bins(histogram_df: DataFrame, bins: int) -> DataFrame:
    """Fill in the missing bins of each group in a ``histogram`` result with a ``count`` of 0."""
    grouped = histogram_df.groupBy(
        *[name for name in histogram_df.columns if name not in ("bin", "count")]
    )
    counts = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
    )
    all_bins = counts.withColumn("bin", explode_range(0, bins - 1))
    return all_bins.withColumn(
        "count", F.zeroifnull(F.try_element_at("counts", "bin"))
    ).select(*histogram_df.columns)


def density(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    num_points: int = DENSITY_POINTS,
    max_groups: int | None = None,
    limits: tuple[float, float] | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, on a grid spanning ``limits`` or the group's range.

    The bandwidth follows Scott's rule. Equal values share one weighted kernel, so the cost scales
    with the number of distinct values rather than rows. Groups with a constant value are omitted.
    """
    values = df.select(*by, value).filter(F.col(value).isNotNull())
    group_stats = values.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        (F.stddev_samp(value) * F.count("*") ** -0.2).alias("bandwidth"),
    )
    value_counts = repartition_by_keys(
        values.groupBy(*by, value).count(), *by, salt(value)
    )
    low = F.col("low")
    high = F.col("high")
    bandwidth = F.col("bandwidth")
    grid_start, grid_end = limits or (low, high)
    x = grid_start + (grid_end - grid_start) * F.col("grid_point") / (num_points - 1)
    distance = (x - F.col(value)) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        join_group_aggregates(value_counts, group_stats, by, max_groups)
        .filter(low < high)
        .withColumn("grid_point", explode_range(0, num_points - 1))
        .groupBy(*by, "grid_point")
        .agg(
            F.max(x).alias("x"),
            F.max(bandwidth).alias("bandwidth"),
            F.sum(kernel * F.col("count") / F.col("n")).alias("density"),
        )
    )
