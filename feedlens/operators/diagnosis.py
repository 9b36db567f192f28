"""Root cause analysis for a drop in daily active users."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from feedlens.functions.dates import event_date
from feedlens.functions.text import label
from feedlens.lineage import materialize
from feedlens.operators.filters import filter_period, filter_dates
from feedlens.operators.frames import create_local_df
from feedlens.operators.ranking import with_row_numbers
from feedlens.operators.series import daily_metrics
from feedlens.operators.slices import (
    ALL,
    AUDIENCE_DIMENSIONS,
    SLICE_KEYS,
    explode_slices,
)
from feedlens.periods import DAY, Period

STEP_SCHEMA = (
    "depth int, dimension string, dimension_value string,"
    " baseline_users bigint, users bigint, loss_rate double"
)


def drill_down(
    events: DataFrame,
    day: date,
    baseline_days: int = 7,
    dimensions: Sequence[str] = AUDIENCE_DIMENSIONS,
) -> DataFrame:
    """Rank each dimension's slices by their change in users against the mean of the preceding ``baseline_days``."""
    recent_events = filter_period(events, Period(day - baseline_days * DAY, day))
    is_target_day = F.col("event_date") == F.lit(day)
    users = F.col("users")
    totals = (
        daily_metrics(recent_events, ["dau"], dimensions)
        .groupBy(*SLICE_KEYS)
        .agg(
            F.sum(F.when(is_target_day, F.col("dau")).otherwise(0)).alias("users"),
            F.sum(F.when(is_target_day, 0).otherwise(F.col("dau"))).alias("earlier"),
        )
    )
    # Scale the change by the number of days to keep it an integer, so equal changes tie exactly.
    scaled_change = baseline_days * users - F.col("earlier")
    return with_row_numbers(
        totals, ["dimension"], scaled_change, "dimension_value"
    ).select(
        *SLICE_KEYS,
        users,
        (F.col("earlier") / baseline_days).alias("baseline_users"),
        (scaled_change / baseline_days).alias("change"),
        F.try_divide(scaled_change, "earlier").alias("rel_change"),
        F.col("place").cast("int"),
    )


def _compute_slice_losses(visitors: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each slice's distinct users on the baseline and target days, and its ``loss_rate``."""
    baseline_users = F.count_if(~F.col("on_day"))
    users = F.count_if("on_day")
    return (
        explode_slices(visitors, dimensions)
        .select(*SLICE_KEYS, "on_day", "user_id")
        .distinct()
        .groupBy(*SLICE_KEYS)
        .agg(
            baseline_users.alias("baseline_users"),
            users.alias("users"),
            F.try_divide(baseline_users - users, baseline_users).alias("loss_rate"),
        )
    )


def _find_worst_slice(
    visitors: DataFrame, dimensions: Sequence[str], segment: Row
) -> Row | None:
    """Return the slice with the highest loss rate among those accounting for at least half of the segment's loss."""
    loss = F.col("baseline_users") - F.col("users")
    return (
        _compute_slice_losses(visitors, dimensions)
        .filter(2 * loss >= segment.baseline_users - segment.users)
        .filter(F.col("loss_rate") > segment.loss_rate)
        .orderBy(F.desc("loss_rate"), loss.desc(), *SLICE_KEYS)
        .first()
    )


def find_root_cause(
    events: DataFrame,
    day: date,
    baseline_day: date,
    dimensions: Sequence[str] = AUDIENCE_DIMENSIONS,
) -> DataFrame:
    """Greedily drill down, one dimension at a time, to the segment with the highest user loss rate.

    Each row adds a filter and reports the metrics of the resulting segment; depth 0 covers all users.
    The log is read once, and each step collects a single row to the driver.
    """
    is_target_day = (event_date() == F.lit(day)).alias("on_day")
    visitors = materialize(
        filter_dates(events, [baseline_day, day])
        .select(is_target_day, "user_id", *dimensions)
        .distinct()
    )
    empty_segment = Row(
        dimension=ALL, dimension_value=ALL, baseline_users=0, users=0, loss_rate=None
    )
    path = [_compute_slice_losses(visitors, [ALL]).first() or empty_segment]
    remaining_dimensions = list(dimensions)
    # Stop if a segment lost all its users, since no subsegment can have a higher loss rate.
    while remaining_dimensions and 0 < path[-1].users < path[-1].baseline_users:
        step = _find_worst_slice(visitors, remaining_dimensions, path[-1])
        if step is None:
            break
        path.append(step)
        remaining_dimensions.remove(step.dimension)
        visitors = visitors.filter(label(step.dimension) == step.dimension_value)
    rows = [(depth, *step) for depth, step in enumerate(path)]
    return create_local_df(events.sparkSession, rows, STEP_SCHEMA)
