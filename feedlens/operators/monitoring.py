"""Short-interval health metrics and anomaly alerting.

Events are aggregated to points (one per time bucket and OS) and points to windows. An alert fires
when a window's mean deviates too far from that of the window exactly one day earlier. The batch
check, historical replay and streaming queries all share these steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import (
    floor_time,
    cycle_offset_micros,
    shift_timestamp,
    time_bucket_index,
    time_bucket_start,
)
from feedlens.functions.events import PLATFORMS, pooled_ctr
from feedlens.functions.ratios import rounded_ratio
from feedlens.functions.statistics import variance
from feedlens.functions.text import label, format_number
from feedlens.operators.frames import (
    explode_literals,
    explode_variants,
    create_local_df,
    melt,
)
from feedlens.operators.kpis import PRODUCTS
from feedlens.operators.presence import pack_presence, unpack_presence
from feedlens.periods import DAY, EPOCH

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
EVENT_COUNTS = ("views", "likes", "messages")
HEALTH_METRICS = ("feed_users", "messenger_users", *EVENT_COUNTS, "ctr")
PRODUCT_USER_KEYS = ("in_feed", "in_messenger", "user_id")
WINDOW_KEYS = ("window_start", "os", "metric")
ALERT_COLUMNS = (*WINDOW_KEYS, "current_value", "past_value", "message")

# Standard deviation column for each band type.
BAND_STD_COLUMNS = {"current": "current_std", "previous": "past_std"}
Band = Literal["current", "previous"]

# Prevents floating-point rounding from triggering an alert when the band has zero width.
TOLERANCE = 1e-9
CTR_DECIMALS = 3


def point_metrics() -> list[Column]:
    """Return aggregates for a point's six health metrics. The input must have one row per user and product."""
    user_counts = [
        F.count_if(f"in_{product}").alias(f"{product}_users") for product in PRODUCTS
    ]
    return [*user_counts, *sum_columns(*EVENT_COUNTS), pooled_ctr().alias("ctr")]


def pack_points(
    events: DataFrame,
    grain: timedelta = MINUTE,
    platforms: Sequence[str] | None = PLATFORMS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Pack ``app_events`` into presence bitmaps per OS. If ``platforms`` is None, every OS is kept."""
    if platforms is not None:
        events = events.filter(F.col("os").isin(*platforms))
    labelled = events.withColumn("os", label("os"))
    return pack_presence(
        labelled,
        time_bucket_index("time", grain),
        [*by, "os"],
        [PRODUCT_USER_KEYS],
        EVENT_COUNTS,
    )


def unpack_points(packed: DataFrame, grain: timedelta = MINUTE) -> DataFrame:
    return (
        unpack_presence(packed)
        .groupBy(time_bucket_start("step", grain).alias("time"), "os")
        .agg(*point_metrics())
    )


def monitor_points(
    events: DataFrame,
    grain: timedelta = MINUTE,
    platforms: Sequence[str] | None = PLATFORMS,
) -> DataFrame:
    """Compute the six health metrics for each ``time`` (floored to ``grain``) and ``os`` with events."""
    return unpack_points(pack_points(events, grain, platforms), grain)


def summarize_points(points: DataFrame, window: Column) -> DataFrame:
    """Aggregate points to one row per ``window``, OS and ``metric``.

    ``points``, ``mean_value`` and ``std_value`` are the count, mean and standard deviation of non-null values.
    ``window_value`` is their sum, or the pooled ratio for CTR; ``shown_value`` is its display value in alerts.
    """
    is_ctr = F.col("metric") == "ctr"
    total = F.zeroifnull(F.sum("value"))
    rounded_ctr = rounded_ratio(F.sum("likes"), F.sum("views"), CTR_DECIMALS)
    return (
        melt(points, points.columns, HEALTH_METRICS)
        .groupBy(window, "os", "metric")
        .agg(
            F.count("value").cast("int").alias("points"),
            F.avg("value").alias("mean_value"),
            F.sqrt(variance("value")).alias("std_value"),
            F.when(is_ctr, pooled_ctr()).otherwise(total).alias("window_value"),
            F.when(is_ctr, rounded_ctr).otherwise(total).alias("shown_value"),
        )
    )


def window_stats(
    points: DataFrame, length: timedelta = QUARTER_HOUR, origin: datetime = EPOCH
) -> DataFrame:
    """Apply ``summarize_points`` over half-open tumbling windows aligned to ``origin``."""
    # Repartition before unpivoting so each point is shuffled once rather than once per metric.
    partitioned = points.withColumn(
        "window_start", floor_time("time", length, origin)
    ).repartition("window_start", "os")
    return summarize_points(partitioned, F.col("window_start"))


def lagged_window_value(name: str, lag: timedelta = DAY) -> Column:
    """Return a column's value in the window exactly ``lag`` earlier, or null if that window is missing.

    Windows at the same time of day are consecutive within a partition, which avoids a self-join.
    """
    start = F.col("window_start")
    window_spec = Window.partitionBy(
        "os", "metric", cycle_offset_micros(start, lag)
    ).orderBy(start)
    return F.when(
        F.lag(start).over(window_spec) == shift_timestamp(start, -lag),
        F.lag(name).over(window_spec),
    )


def day_over_day(
    events: DataFrame, length: timedelta = QUARTER_HOUR, lag: timedelta = DAY
) -> DataFrame:
    """Compare each window's metrics, aggregated over the whole window, with those of a day earlier."""
    windows = monitor_points(events, length).withColumnRenamed("time", "window_start")
    current = F.col("current_value")
    past = F.col("past_value")
    return (
        melt(windows, ["window_start", "os"], HEALTH_METRICS)
        .withColumnRenamed("value", "current_value")
        .withColumn("past_value", lagged_window_value("current_value", lag))
        .withColumn("rel_change", F.try_divide(current - past, past))
    )


def pair_windows(stats: DataFrame, lag: timedelta = DAY) -> DataFrame:
    """Return ``window_stats`` as ``current_*`` columns, with ``past_*`` columns from a day earlier."""
    source_columns = {"mean": "mean_value", "std": "std_value", "value": "shown_value"}
    return stats.select(
        *WINDOW_KEYS,
        "points",
        *[
            F.col(source).alias(f"current_{name}")
            for name, source in source_columns.items()
        ],
        *[
            lagged_window_value(source, lag).alias(f"past_{name}")
            for name, source in source_columns.items()
        ],
    )


def _exceeds_band(width: Column) -> Column:
    """Check whether the means differ by more than ``width``; null if a mean or standard deviation is missing."""
    return F.abs(F.col("current_mean") - F.col("past_mean")) > width + TOLERANCE


def detect_anomalies(
    pairs: DataFrame, band_width: float = 1.0, band: Band = "current"
) -> DataFrame:
    """Add ``is_tested``, ``is_alert`` and the alert's ``message`` to paired windows.

    An alert fires when the means differ by more than ``band_width`` standard deviations. With the
    ``current`` band, a single spike also raises the alert threshold; ``previous`` avoids that.
    """
    is_breach = _exceeds_band(band_width * F.col(BAND_STD_COLUMNS[band]))
    current = F.col("current_value")
    past = F.col("past_value")
    percent_change = F.round(F.try_divide(100 * (current - past), past)).cast("long")
    message = F.format_string(
        "Alert: %s on %s is %s, against %s a day earlier%s",
        "metric",
        "os",
        format_number(current),
        format_number(past),
        F.when(
            percent_change.isNotNull(), F.format_string(" (%+d%%)", percent_change)
        ).otherwise(""),
    )
    return pairs.withColumns(
        {
            "is_tested": is_breach.isNotNull(),
            "is_alert": F.coalesce(is_breach, F.lit(False)),
            "message": F.when(is_breach, message),
        }
    )


def alert_key() -> list[Column]:
    """Return the key columns that identify an alert in an outbox."""
    return [F.unix_seconds("window_start"), F.col("os"), F.col("metric")]


def threshold_sweep(
    pairs: DataFrame,
    widths: Sequence[int] = (1, 2, 3),
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Compute the historical alert rate per OS, metric, band type and band width (``alpha``)."""
    keys = ["os", "metric", "band", "alpha"]
    is_breach = _exceeds_band(F.col("alpha") * F.col("deviation"))
    counts = (
        pairs.select(
            "*",
            explode_variants(
                "band",
                {band: {"deviation": std} for band, std in BAND_STD_COLUMNS.items()},
            ),
        )
        .withColumn("alpha", explode_literals(widths))
        .groupBy(*keys)
        .agg(F.count(is_breach).alias("tested"), F.count_if(is_breach).alias("alerts"))
    )
    parameter_grid = create_local_df(
        pairs.sparkSession,
        [
            (os, metric, band)
            for os in platforms
            for metric in HEALTH_METRICS
            for band in BAND_STD_COLUMNS
        ],
        "os string, metric string, band string",
    ).withColumn("alpha", explode_literals(widths))
    return (
        parameter_grid.join(counts, keys, "left")
        .fillna(0, ["tested", "alerts"])
        .withColumn("alert_rate", F.try_divide("alerts", "tested"))
    )
