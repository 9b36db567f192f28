"""Test filters, joins, ranking and packed presence against plain Python reference results."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from feedlens.functions.dates import event_date
from feedlens.operators import filters, joins, kpis, messaging, presence, ranking
from feedlens.operators.distributions import histogram
from feedlens.operators.frames import create_local_df
from feedlens.periods import DAY
from tests.support import (
    make_feed_action,
    utc_time,
    day,
    make_feed_df,
    message,
    make_messages_df,
    rows,
    settings,
)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    return request.getfixturevalue(
        "spark" if request.param == "broadcast" else "unhelpful_spark"
    )


@pytest.fixture
def hundred_days(spark):
    return make_feed_df(
        spark,
        [make_feed_action(n, utc_time("01-01 00:00") + n * DAY) for n in range(100)],
    )


def collect_event_dates(events_df):
    return [event_day for (event_day,) in rows(events_df.select(event_date()))]


def test_date_filters(hundred_days):
    assert collect_event_dates(
        filters.filter_previous_day(hundred_days, day("03-01"))
    ) == [day("02-29")]
    assert collect_event_dates(
        filters.filter_date_range(hundred_days, end=day("01-02"))
    ) == [day("01-01"), day("01-02")]
    assert collect_event_dates(
        filters.filter_date_range(hundred_days, start=day("04-09"))
    ) == [day("04-09")]
    assert collect_event_dates(
        filters.recent_window(hundred_days, utc_time("01-03 00:00"), DAY)
    ) == [day("01-02")]


@pytest.mark.parametrize("count", [0, 3, 50])
def test_selects_and_excludes_non_contiguous_dates(hundred_days, count):
    all_dates = collect_event_dates(hundred_days)
    selected_dates = random.Random(count).sample(all_dates, count)
    assert collect_event_dates(
        filters.filter_dates(hundred_days, selected_dates)
    ) == sorted(selected_dates)
    assert collect_event_dates(
        filters.exclude_dates(hundred_days, selected_dates)
    ) == sorted(set(all_dates) - set(selected_dates))


def test_filter_slice_matches_value_list_or_null(spark):
    feed_df = make_feed_df(
        spark,
        [
            make_feed_action(user_id, "05-01 10:00", exp_group=user_id or None)
            for user_id in range(4)
        ],
    )
    assert rows(
        filters.filter_slice(feed_df, os="iOS", exp_group=[1, 3]), "user_id"
    ) == [(1,), (3,)]
    assert rows(filters.filter_slice(feed_df, exp_group=None), "user_id") == [(0,)]


def test_active_users_and_received_messages(spark):
    records = [
        message(1, 2, "05-01 10:00"),
        message(1, 2, "05-01 11:00"),
        message(3, None, "05-01 11:00", source=None),
    ]
    messages_df = make_messages_df(spark, records)
    assert rows(kpis.active_users(messages_df, ["source"]), "source", "users") == [
        ("organic", 1),
        (None, 1),
    ]
    assert rows(messaging.messages_received(messages_df)) == [(day("05-01"), 2, 2, 1)]


def test_group_aggregates_join_to_all_rows_including_null_keys(either_join):
    df = create_local_df(
        either_join,
        [("a", 1), ("a", 3), (None, 5), (None, 5), ("", 7)],
        "key string, x long",
    )
    totals_df = joins.with_group_aggregates(df, ["key"], F.sum("x").alias("total"))
    assert rows(totals_df) == [
        ("", 7, 7),
        ("a", 1, 4),
        ("a", 3, 4),
        (None, 5, 10),
        (None, 5, 10),
    ]
    assert (
        rows(joins.with_group_aggregates(df, [], F.sum("x").alias("total")), "total")
        == [(21,)] * 5
    )


def test_lookup_is_broadcast_only_when_string_data_fits_threshold(spark):
    def is_broadcast(length):
        lookup_df = create_local_df(spark, [(1, "x" * length)], "id long, name string")
        joined_df = joins.join_lookup(spark.range(10), lookup_df, ["id"])
        assert joined_df.count() == 1
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with settings(
        spark,
        {
            joins.BROADCAST_THRESHOLD_KEY: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert is_broadcast(10)
        assert not is_broadcast(5_000)


@pytest.mark.parametrize(
    ("threshold", "hinted"),
    [("10MB", True), ("16k", True), ("15000b", False), ("-1", False)],
)
def test_broadcast_if_small_respects_session_threshold(spark, threshold, hinted):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = (
            joins.broadcast_if_small(spark.range(1_000))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
    assert ("broadcast" in plan) == hinted


def test_join_periods_matches_only_dates_in_range(either_join):
    rng = random.Random(1)
    dates = [date(1969, 1, 1) + timedelta(rng.randrange(3_000)) for _ in range(300)]
    periods = [(n, *rng.sample(dates, 2)) for n in range(20)] + [
        (20, dates[0], date.max)
    ]
    joined_df = joins.join_periods(
        create_local_df(either_join, zip(dates), "event_date date"),
        create_local_df(either_join, periods, "id int, start_date date, end_date date"),
    )
    expected = [
        (n, event_day)
        for n, start, end in periods
        for event_day in dates
        if start <= event_day <= end
    ]
    assert rows(joined_df, "id", "event_date") == sorted(expected)


def test_midranks_and_medians_of_signed_tied_and_close_values(spark):
    rng = random.Random(2)
    edge_values = [0.0] * 8 + [
        -0.0,
        -3.5,
        -1e-12,
        1e-12,
        1.0,
        1.0 + 1e-12,
        1.0001,
        1e300,
        -1e300,
        None,
    ]
    records = [
        (n, rng.choice(["a", "b", None]), rng.choice(edge_values + [rng.random()] * 6))
        for n in range(301)
    ]
    df = create_local_df(spark, records, "id int, key string, x double")
    groups = {
        key: [x for _, k, x in records if k == key and x is not None]
        for key in ("a", "b", None)
    }
    expected = [
        (
            n,
            sum(other < x for other in groups[key]) + (groups[key].count(x) + 1) / 2,
            groups[key].count(x),
        )
        for n, key, x in records
        if x is not None
    ]
    assert (
        rows(ranking.midranks(df, "x", ["key"]), "id", "midrank", "tie_size")
        == expected
    )
    medians_df = ranking.exact_median(
        df.groupBy("key", "x").count(), "x", "count", ["key"]
    )
    assert dict(rows(medians_df)) == {
        key: statistics.median(group) for key, group in groups.items()
    }


def test_presence_counts_each_user_once_per_step_across_blocks_and_batches(spark):
    rng = random.Random(3)
    events = [(rng.randrange(-70, 135), rng.randrange(6), 1) for _ in range(900)]
    batch_dfs = [
        create_local_df(spark, batch, "tick long, user long, hits int")
        for batch in (events[:400], events[400:])
    ]
    first_df, second_df = (
        presence.pack_presence(batch_df, F.col("tick"), [], [["user"]], ["hits"])
        for batch_df in batch_dfs
    )
    merged_df = presence.merge_presence(first_df.unionByName(second_df), ["hits"])
    counts_df = (
        presence.unpack_presence(merged_df)
        .groupBy("step")
        .agg(F.count("user"), F.sum("hits"))
    )
    user_counts = Counter(tick for tick, _, _ in set(events))
    hit_counts = Counter(tick for tick, _, _ in events)
    assert rows(counts_df) == [
        (tick, user_counts[tick], hit_counts[tick]) for tick in sorted(hit_counts)
    ]


def test_histogram_edges(spark):
    records = [("a", 0.0), ("a", 0.29), ("a", 1.0), ("a", None), ("b", 5.0), ("b", 5.0)]
    histogram_df = histogram(
        create_local_df(spark, records, "key string, x double"), "x", ["key"]
    )
    assert rows(histogram_df, "key", "bin", "count") == [
        ("a", 0, 1),
        ("a", 29, 1),
        ("a", 99, 1),
        ("b", 0, 2),
    ]
