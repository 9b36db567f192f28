"""Aggregations by slice, where a slice is one value of one dimension, such as ``os = iOS``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.text import label
from feedlens.operators.frames import explode_variants

SLICE_KEYS = ("dimension", "dimension_value")

# Used as both the dimension name and the value of the overall slice, which includes every row.
ALL = "all"

FEED_DIMENSIONS = (ALL, "os", "source", "country")
AUDIENCE_DIMENSIONS = ("os", "source", "country", "gender", "age")


def dimension_columns(dimensions: Sequence[str]) -> list[str]:
    """Return the source column names for ``dimensions``, excluding ``ALL``."""
    return [name for name in dimensions if name != ALL]


def explode_slices(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode each row into one row per dimension, replacing the dimension columns with the slice keys."""
    dimension_values = {
        name: {"dimension_value": F.lit(ALL) if name == ALL else label(name)}
        for name in dimensions
    }
    passthrough_cols = [name for name in df.columns if name not in dimensions]
    return df.select(*passthrough_cols, explode_variants("dimension", dimension_values))


def slice_totals(
    events: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    counts: Sequence[Column],
) -> DataFrame:
    """Aggregate additive ``counts`` per key and slice.

    Events are pre-aggregated by combination of dimension values, so far fewer rows need to be
    exploded.
    """
    partial_totals = events.groupBy(*keys, *dimension_columns(dimensions)).agg(*counts)
    count_cols = partial_totals.columns[-len(counts) :]
    return (
        explode_slices(partial_totals, dimensions)
        .groupBy(*keys, *SLICE_KEYS)
        .agg(*sum_columns(*count_cols))
    )


def slice_users(
    events: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Count distinct ``users`` per key and slice. A user with several values for a dimension counts under each."""
    user_dims = events.select(
        *keys, "user_id", *dimension_columns(dimensions)
    ).distinct()
    return (
        explode_slices(user_dims, dimensions)
        .groupBy(*keys, *SLICE_KEYS)
        .agg(F.count_distinct("user_id").alias("users"))
    )
