"""Definitions of view, like and message events, shared by all metrics.

Actions are matched exactly, so ``View`` and ``like `` (trailing space) are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column

# Expected values in the app's event logs.
ACTIONS = ("view", "like")
PLATFORMS = ("iOS", "Android")
TRAFFIC_SOURCES = ("ads", "organic")


def is_view() -> Column:
    return F.col("action") == "view"


def is_like() -> Column:
    return F.col("action") == "like"


def has_receiver() -> Column:
    """Return whether a messenger row has a receiver and therefore counts as a message."""
    return F.col("receiver_id").isNotNull()


def one_if(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def action_counts() -> list[Column]:
    """Return the ``views`` and ``likes`` count aggregates."""
    return [F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")]


def action_flags() -> list[Column]:
    """Return ``views`` and ``likes`` as per-row 0/1 indicator columns."""
    return [one_if(is_view()).alias("views"), one_if(is_like()).alias("likes")]


def ctr() -> Column:
    """Return the click-through rate, ``likes / views``. It is null when there are no views and may exceed 1."""
    return F.try_divide("likes", "views")


def pooled_ctr() -> Column:
    """Return the aggregate click-through rate, ``sum(likes) / sum(views)``."""
    return F.try_divide(F.sum("likes"), F.sum("views"))


def timestamped_value(col: ColumnOrName, timestamp: ColumnOrName = "time") -> Column:
    """Return a ``(time, value)`` struct, or null if the value is null.

    Structs sort by time and then by value, so ``max`` selects the latest non-null value and ``min``
    the earliest, with deterministic tie-breaking regardless of partitioning.
    """
    observation = F.struct(
        to_column(timestamp).alias("time"), to_column(col).alias("value")
    )
    return F.when(to_column(col).isNotNull(), observation)
