"""Post-level metrics: mean CTR, the most viewed posts, and contest winners.

The rankings scan the feed twice. The first pass counts views and likes with a small shuffle to find the
top posts, and the second counts distinct users for those only. A single pass would shuffle nearly every event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.functions.dates import event_date
from feedlens.functions.events import action_counts, ctr, is_like, is_view, pooled_ctr
from feedlens.lineage import materialize
from feedlens.operators.filters import filter_date_range
from feedlens.operators.joins import join_lookup, join_periods
from feedlens.operators.slices import (
    FEED_DIMENSIONS,
    SLICE_KEYS,
    slice_totals,
    slice_users,
)


def _drop_null_post_ids(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("post_id").isNotNull())


def _daily_post_counts(feed: DataFrame) -> DataFrame:
    return (
        _drop_null_post_ids(feed).groupBy(event_date(), "post_id").agg(*action_counts())
    )


def _top_n_per_group(
    posts: DataFrame, by: Sequence[str], score_column: str, top_n: int
) -> DataFrame:
    """Return the ``top_n`` posts with a positive score per group. Spark applies the limit per task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(*by).orderBy(F.desc(score_column), "post_id")
    )
    return (
        posts.filter(F.col(score_column) > 0)
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
    )


def mean_post_ctr(feed: DataFrame) -> DataFrame:
    """Compute the daily unweighted mean CTR of viewed posts and the pooled CTR, which popular posts dominate."""
    return (
        _daily_post_counts(feed)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("posts"),
            F.count(ctr()).alias("viewed_posts"),
            F.avg(ctr()).alias("mean_post_ctr"),
            pooled_ctr().alias("pooled_ctr"),
        )
    )


def top_posts(
    feed: DataFrame, top_n: int = 10, dimensions: Sequence[str] = FEED_DIMENSIONS
) -> DataFrame:
    """Return each slice's most viewed posts with distinct viewer counts, breaking ties by lowest ``post_id``."""
    totals = slice_totals(
        _drop_null_post_ids(feed), ["post_id"], dimensions, action_counts()
    )
    ranked_posts = materialize(_top_n_per_group(totals, SLICE_KEYS, "views", top_n))
    top_views = join_lookup(
        feed.filter(is_view()),
        ranked_posts.select("post_id"),
        ["post_id"],
        "left_semi",
        ranked_posts.count(),
    )
    viewers = slice_users(top_views, ["post_id"], dimensions).withColumnRenamed(
        "users", "viewers"
    )
    return ranked_posts.join(viewers, [*SLICE_KEYS, "post_id"]).select(
        *SLICE_KEYS, "place", "post_id", "views", "likes", "viewers", ctr().alias("ctr")
    )


def contest_winners(feed: DataFrame, contests: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top posts first seen during each contest, ranked by likes received by its end."""
    entry_keys = ["campaign_id", "post_id"]
    post_days = _daily_post_counts(feed).withColumn(
        "first_date", F.min("event_date").over(Window.partitionBy("post_id"))
    )
    entries = (
        join_periods(
            post_days, contests.select("campaign_id", "start_date", "end_date")
        )
        .filter(F.col("first_date") >= F.col("start_date"))
        .groupBy(*entry_keys, "start_date", "end_date")
        .agg(*sum_columns("likes", "views"))
    )
    winners = materialize(_top_n_per_group(entries, ["campaign_id"], "likes", top_n))
    winner_count, start_date, end_date = winners.agg(
        F.count("*"), F.min("start_date"), F.max("end_date")
    ).first()
    likes = (
        filter_date_range(feed, start_date, end_date)
        .filter(is_like())
        .select(event_date(), "post_id", "user_id")
    )
    return (
        join_periods(likes, winners, ["post_id"], winner_count)
        .groupBy("campaign_id", "place", "post_id", "likes", "views")
        .agg(F.count_distinct("user_id").alias("likers"))
    )
