"""Daily time series of feed metrics, used for forecasting and impact analysis.

A series has one row per date, so the size of a window partition is bounded by the number of dates,
regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import any_of
from feedlens.functions.dates import dates_between, event_date
from feedlens.functions.events import PLATFORMS, action_flags, ctr, one_if
from feedlens.operators.filters import filter_period
from feedlens.operators.frames import (
    explode_range,
    estimate_shuffle_partitions,
    create_local_df,
    melt,
    union_by_name,
)
from feedlens.operators.joins import join_lookup
from feedlens.operators.presence import merge_presence, pack_presence, unpack_presence
from feedlens.operators.slices import (
    ALL,
    FEED_DIMENSIONS,
    SLICE_KEYS,
    dimension_columns,
    explode_slices,
)
from feedlens.periods import Period

KPI_METRICS = ("dau", "views", "likes")
COUNT_METRICS = ("dau", "posts", "views", "likes")
METRICS = (*COUNT_METRICS, "post_ctr")
CAMPAIGN_KINDS = ("flashmob", "ads")


def daily_metrics(
    feed: DataFrame,
    metrics: Sequence[str] = METRICS,
    dimensions: Sequence[str] = FEED_DIMENSIONS,
) -> DataFrame:
    """Compute only the requested ``METRICS`` for each slice and date with data, in a single scan.

    ``posts`` counts distinct posts and ``post_ctr`` is the unweighted mean CTR of posts with views. A user
    or post seen with several values of a dimension is counted once for each value.
    """
    needs_post_ctr = "post_ctr" in metrics
    count_cols = (
        ["views", "likes"]
        if needs_post_ctr or {"views", "likes"} & set(metrics)
        else []
    )
    packed_df = pack_presence(
        feed.select("*", *action_flags()) if count_cols else feed,
        step=F.unix_date(event_date()),
        by=dimension_columns(dimensions),
        identities=(
            [["user_id"], ["post_id"]]
            if "posts" in metrics and not needs_post_ctr
            else [["user_id"]]
        ),
        counts=count_cols,
        detail=["post_id"] if needs_post_ctr else [],
    )
    if needs_post_ctr and dimension_columns(dimensions):
        # Each post and date has one row per combination of dimension values, regardless of event volume.
        # Co-locating these rows lets one task slice and merge them, avoiding a shuffle of each row per dimension.
        # The sort only improves shuffle compression by making equal dimension values adjacent.
        sorted_df = packed_df.sortWithinPartitions(
            F.hash(*dimension_columns(dimensions))
        )
        packed_df = sorted_df.repartition(
            estimate_shuffle_partitions(feed), "user_id", "post_id", "step"
        )
    sliced_df = explode_slices(packed_df, dimensions)
    if dimension_columns(dimensions):
        sliced_df = merge_presence(sliced_df, count_cols)
    agg_exprs = {
        "dau": F.count("user_id"),
        "posts": F.count("post_id"),
        "views": F.sum("views"),
        "likes": F.sum("likes"),
        "post_ctr": F.avg(F.when(F.isnotnull("post_id"), ctr())),
    }
    return (
        unpack_presence(sliced_df)
        .groupBy(*SLICE_KEYS, F.date_from_unix_date("step").alias("event_date"))
        .agg(*[agg_exprs[metric].alias(metric) for metric in metrics])
    )


def fill_gaps(
    series: DataFrame,
    by: Sequence[str],
    counts: Sequence[str],
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Add a row for each missing date in each series, flagged with ``is_gap``.

    In added rows, ``counts`` are 0 and other value columns are null. Each series spans its own first
    to last date, unless an earlier ``start`` or a later ``end`` is given.
    """
    window = Window.partitionBy(*by).orderBy("event_date")
    day = F.col("event_date")
    range_start = F.least(
        day, F.when(F.lag(day).over(window).isNull(), F.lit(start).cast("date"))
    )
    range_end = F.coalesce(
        F.lead(day).over(window) - 1, F.greatest(day, F.lit(end).cast("date"))
    )
    is_gap = F.col("_day") != day
    value_cols = [
        F.when(~is_gap, F.col(name))
        .otherwise(0 if name in counts else None)
        .alias(name)
        for name in series.columns
        if name not in (*by, "event_date")
    ]
    return (
        series.withColumns({"_opens": range_start, "_closes": range_end})
        .withColumn("_day", F.explode(F.sequence("_opens", "_closes")))
        .select(
            *by, F.col("_day").alias("event_date"), *value_cols, is_gap.alias("is_gap")
        )
    )


def metric_series(
    feed: DataFrame, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Return each slice's ``METRICS`` in long format, with gaps filled between its first and last date."""
    filled_df = fill_gaps(
        daily_metrics(feed, METRICS, dimensions), SLICE_KEYS, COUNT_METRICS
    )
    return melt(filled_df, [*SLICE_KEYS, "event_date", "is_gap"], METRICS).select(
        *SLICE_KEYS, "metric", "event_date", "value", "is_gap"
    )


def slice_history(
    feed: DataFrame,
    period: Period,
    metrics: Sequence[str] = COUNT_METRICS,
    dimensions: Sequence[str] = FEED_DIMENSIONS,
) -> DataFrame:
    """Return a ``value`` per metric and date in the period, for each slice with data in that period."""
    daily_df = daily_metrics(filter_period(feed, period), metrics, dimensions)
    filled_df = fill_gaps(daily_df, SLICE_KEYS, COUNT_METRICS, period.start, period.end)
    return melt(filled_df, [*SLICE_KEYS, "event_date"], metrics)


def densify_daily_metrics(
    daily_df: DataFrame,
    period: Period,
    metrics: Sequence[str] = METRICS,
    series_keys: DataFrame | None = None,
) -> DataFrame:
    """Return ``daily_metrics`` in long format for every date in the period, even if the input is empty.

    ``series_keys`` lists the series that must appear in the output. If omitted, a single series is assumed.
    """
    if series_keys is None:
        series_keys = daily_df.sparkSession.range(0, 1, 1, 1).drop("id")
    keys = [*series_keys.columns, "event_date"]
    zeros_df = series_keys.select(
        *series_keys.columns,
        explode_range(period.start, period.end).alias("event_date"),
        *[F.lit(0).alias(name) for name in metrics if name in COUNT_METRICS],
    )
    filled_df = (
        union_by_name(daily_df, zeros_df)
        .groupBy(*keys)
        .agg(*[F.max(name).alias(name) for name in metrics])
    )
    return melt(filled_df, keys, metrics)


def overall_history(
    feed: DataFrame, period: Period, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return a feed-wide ``value`` per metric and date in the period."""
    return densify_daily_metrics(
        daily_metrics(filter_period(feed, period), metrics, [ALL]), period, metrics
    )


def platform_history(
    feed: DataFrame,
    period: Period,
    metrics: Sequence[str] = COUNT_METRICS,
    platforms: Sequence[str] = PLATFORMS,
) -> DataFrame:
    """Return a ``value`` per requested ``os``, metric and date in the period. Platform ``all`` is the whole feed."""
    os_values = [platform for platform in platforms if platform != ALL]
    daily_df = (
        daily_metrics(
            filter_period(feed, period),
            metrics,
            [ALL, "os"] if ALL in platforms else ["os"],
        )
        .filter((F.col("dimension") == ALL) | F.col("dimension_value").isin(os_values))
        .withColumnRenamed("dimension_value", "os")
    )
    return densify_daily_metrics(
        daily_df,
        period,
        metrics,
        create_local_df(feed.sparkSession, zip(platforms), "os string"),
    )


def kpi_history(
    feed: DataFrame, period: Period, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Return DAU, views and likes as in ``slice_history``, including slices with data only outside the period."""
    combinations = feed.select(*dimension_columns(dimensions)).distinct()
    slices = explode_slices(combinations, dimensions).distinct()
    daily_df = daily_metrics(filter_period(feed, period), KPI_METRICS, dimensions)
    return densify_daily_metrics(daily_df, period, KPI_METRICS, slices)


def series_coverage(
    daily_df: DataFrame, by: Sequence[str], min_train_days: int, horizon: int
) -> DataFrame:
    """Summarize each series' date range, gaps and number of available backtest folds.

    ``daily_df`` has one row per series and date with data.
    """
    prev_date = F.lag("event_date").over(Window.partitionBy(*by).orderBy("event_date"))
    first_date = F.min("event_date")
    last_date = F.max("event_date")
    active_days = F.count("*").cast("int")
    total_days = F.datediff(last_date, first_date) + 1
    return (
        daily_df.withColumn("_gap", F.datediff("event_date", prev_date) - 1)
        .groupBy(*by)
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            active_days.alias("active_days"),
            (total_days - active_days).alias("missing_days"),
            F.zeroifnull(F.max("_gap")).alias("longest_gap"),
            F.greatest(total_days - min_train_days - horizon + 1, F.lit(0)).alias(
                "backtest_folds"
            ),
        )
    )


def period_flag(*periods: Period) -> Column:
    """Return 1 if ``event_date`` falls in any of the periods, otherwise 0."""
    return one_if(
        any_of(
            F.col("event_date").between(period.start, period.end) for period in periods
        )
    )


def with_campaign_flags(
    series: DataFrame,
    campaigns: DataFrame,
    period: Period,
    kinds: Sequence[str] = CAMPAIGN_KINDS,
) -> DataFrame:
    """Add an indicator per campaign kind: 1 on dates in ``period`` when such a campaign is active, otherwise 0."""
    dates = dates_between(
        F.greatest("start_date", F.lit(period.start)),
        F.least("end_date", F.lit(period.end)),
    )
    flags = (
        campaigns.select(F.explode(dates).alias("event_date"), "kind")
        .groupBy("event_date")
        .agg(*[F.max(one_if(F.col("kind") == kind)).alias(kind) for kind in kinds])
    )
    flagged_df = join_lookup(
        series, flags, ["event_date"], "left", max_rows=period.days
    )
    return flagged_df.fillna(0, list(kinds)).select(*series.columns, *kinds)


def future_frame(
    series: DataFrame,
    by: Sequence[str],
    counts: Sequence[str],
    last_date: date,
    horizon: int,
) -> DataFrame:
    """Extend each series to ``horizon`` days after ``last_date``, filling any gaps.

    ``counts`` are 0 on missing past dates and null on dates flagged ``is_future``.
    """
    is_future = F.col("event_date") > F.lit(last_date)
    return fill_gaps(
        series, by, counts, end=Period.after(last_date, horizon).end
    ).select(
        *by,
        "event_date",
        is_future.alias("is_future"),
        *[F.when(~is_future, F.col(name)).alias(name) for name in counts],
    )
