"""Approximate dashboard metrics, computed from mergeable sketches of bounded size.

Only sketches are shuffled, never user IDs, so the cost after the scan does not grow with the
number of users.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.dates import event_date
from feedlens.functions.events import action_counts, ctr, is_like, is_view
from feedlens.operators.audience import ROLLING_WINDOWS
from feedlens.operators.frames import explode_variants, repartition_by_keys
from feedlens.operators.kpis import user_feed_activity
from feedlens.operators.slices import (
    FEED_DIMENSIONS,
    SLICE_KEYS,
    dimension_columns,
    explode_slices,
)

# HyperLogLog precision (log2 of the bucket count). The standard errors are about 0.8% and 1.6%.
AUDIENCE_PRECISION = 14
POST_PRECISION = 12

PERCENTILES = (10, 25, 50, 75, 90, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_rolling_active_users(
    events: DataFrame,
    dimensions: Sequence[str] = FEED_DIMENSIONS,
    windows: Mapping[str, int] = ROLLING_WINDOWS,
    precision: int = AUDIENCE_PRECISION,
) -> DataFrame:
    """Estimate distinct users in each trailing window, for every slice and date that has events.

    Estimates are clamped so that a longer window never reports fewer users than a shorter one.
    """
    partial_sketches = events.groupBy(event_date(), *dimension_columns(dimensions)).agg(
        F.hll_sketch_agg("user_id", precision).alias("sketch")
    )
    daily_sketches = (
        explode_slices(partial_sketches, dimensions)
        .groupBy(*SLICE_KEYS, "event_date")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy(F.unix_date("event_date"))
    estimates, running_max = [], F.lit(1)
    for name, window_days in sorted(windows.items(), key=lambda window: window[1]):
        merged_sketch = F.hll_union_agg("sketch").over(
            slice_window.rangeBetween(1 - window_days, 0)
        )
        running_max = F.greatest(running_max, F.hll_sketch_estimate(merged_sketch))
        estimates.append(running_max.alias(name))
    return repartition_by_keys(daily_sketches, *SLICE_KEYS).select(
        *SLICE_KEYS, "event_date", *estimates
    )


def approx_post_reach(feed: DataFrame, precision: int = POST_PRECISION) -> DataFrame:
    """Return exact view and like counts per post, with approximate distinct viewers and likers."""

    def estimate_distinct_users(condition: Column) -> Column:
        sketch = F.hll_sketch_agg(F.when(condition, F.col("user_id")), precision)
        return F.least(F.hll_sketch_estimate(sketch), F.count_if(condition))

    return (
        feed.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            *action_counts(),
            estimate_distinct_users(is_view()).alias("viewers"),
            estimate_distinct_users(is_like()).alias("likers"),
        )
    )


def approx_user_quantiles(
    feed: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate daily percentiles of views and CTR across users with at least one view."""
    quantiles = [percentile / 100 for percentile in percentiles]
    metric_aggs = {
        name: {"values": F.percentile_approx(value, quantiles, accuracy)}
        for name, value in {
            "views": F.col("views").cast("double"),
            "ctr": ctr(),
        }.items()
    }
    percentile_cols = {
        p: {"value": F.col("values")[index]} for index, p in enumerate(percentiles)
    }
    return (
        user_feed_activity(feed)
        .filter(F.col("views") > 0)
        .groupBy("event_date")
        .agg(F.count("*").alias("users"), explode_variants("metric", metric_aggs))
        .select("*", explode_variants("percentile", percentile_cols))
        .select("event_date", "metric", "percentile", "users", "value")
    )
