"""Test approximate aggregates against exact results, cohort tie-breaking, and root-cause analysis."""

from bisect import bisect_left, bisect_right
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from feedlens.operators import sketches
from feedlens.operators.cohorts import retention_by_source
from feedlens.operators.diagnosis import find_root_cause
from feedlens.operators.slices import AUDIENCE_DIMENSIONS
from feedlens.queries import dashboards, dataset
from feedlens.queries.shared_sql import COUNTS, CTR, FEED_SLICES, LOG_CTES
from tests.support import make_feed_action, day, make_feed_df, rows, run_sql


@pytest.fixture(params=["realistic_tables", "awkward_tables", "empty_logs"])
def folder(request):
    return request.getfixturevalue(request.param)


def exact(sql, folder):
    return list(zip(*run_sql(f"WITH {LOG_CTES} {sql}", folder).to_pydict().values()))


def approx_counts(counts, rel_tolerance):
    return [pytest.approx(count, abs=max(2, rel_tolerance * count)) for count in counts]


def test_approx_rolling_active_users_are_within_tolerance(spark, folder):
    visits = f"(SELECT DISTINCT dimension, dimension_value, event_date AS visit, user_id FROM {FEED_SLICES})"
    expected = exact(
        f"""SELECT dimension, dimension_value, day, count(DISTINCT user_id) FILTER (visit = day) AS dau,
                   count(DISTINCT user_id) FILTER (visit > day - 7) AS wau, count(DISTINCT user_id) AS mau
            FROM (SELECT DISTINCT dimension, dimension_value, visit AS day FROM {visits})
            JOIN {visits} USING (dimension, dimension_value) WHERE visit BETWEEN day - 29 AND day GROUP BY ALL""",
        folder,
    )
    actual = rows(dashboards.approx_rolling_active_users(spark, folder))
    assert actual == [
        (*row[:3], *approx_counts(row[3:], 0.05)) for row in sorted(expected)
    ]
    assert all(1 <= dau <= wau <= mau for *_, dau, wau, mau in actual)


def test_approx_post_reach_is_within_tolerance_and_bounded_by_event_counts(
    spark, folder
):
    expected = exact(
        f"""SELECT post_id, {COUNTS}, count(DISTINCT user_id) FILTER (action = 'view') AS viewers,
                   count(DISTINCT user_id) FILTER (action = 'like') AS likers
            FROM feed WHERE post_id IS NOT NULL GROUP BY ALL""",
        folder,
    )
    actual = rows(dashboards.approx_post_reach(spark, folder))
    assert actual == [
        (*row[:3], *approx_counts(row[3:], 0.1)) for row in sorted(expected)
    ]
    for _, views, likes, viewers, likers in actual:
        assert min(views, 1) <= viewers <= views and min(likes, 1) <= likers <= likes


def test_sketch_estimates_are_within_tolerance_at_high_cardinality(spark):
    feed_df = spark.range(600_000).select(
        (F.col("id") % 300_000).alias("user_id"),
        F.timestamp_seconds(F.floor(F.col("id") / 100_000) * 86_400).alias("time"),
        (F.col("id") % 2).alias("post_id"),
        F.lit("view").alias("action"),
    )
    rolling_wau = rows(
        sketches.approx_rolling_active_users(feed_df, ["all"]), "event_date", "wau"
    )
    assert [wau for _, wau in rolling_wau] == approx_counts(
        [100_000, 200_000] + [300_000] * 4, 0.03
    )
    assert [
        viewers for (viewers,) in rows(sketches.approx_post_reach(feed_df), "viewers")
    ] == approx_counts([150_000] * 2, 0.06)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    daily_values = exact(
        f"""SELECT event_date, list(views ORDER BY views) AS v, list(ctr ORDER BY ctr) AS c
            FROM (SELECT event_date, user_id, {COUNTS}, {CTR} AS ctr FROM feed GROUP BY ALL)
            WHERE views > 0 GROUP BY ALL""",
        folder,
    )
    values_by_date = {
        date: {"views": views, "ctr": ctrs} for date, views, ctrs in daily_values
    }
    actual = rows(dashboards.approx_user_quantiles(spark, folder))
    assert len(actual) == 12 * len(values_by_date)
    for date, metric, percentile, users, value in actual:
        values = values_by_date[date][metric]
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert users == len(values)
        assert (
            min(abs(rank - users * percentile / 100) for rank in ranks)
            <= 0.005 * users + 1
        )


def test_cohort_source_uses_earliest_event_and_breaks_ties_by_code_point(spark):
    tied_sources = [
        ("ads", "Ads"),
        ("ads", "ads "),
        ("organic", "b"),
        ("organic", "zebra"),
        (None, "organic"),
        (None, None),
    ]
    events = [
        make_feed_action(user, f"05-0{user} 10:00", source=s)
        for user, pair in enumerate(tied_sources, 1)
        for s in pair
    ]
    events += [
        make_feed_action(user, "05-09 10:00", source="ads") for user in range(1, 7)
    ]
    day_zero_df = retention_by_source(make_feed_df(spark, events)).filter(
        F.col("day_number") == 0
    )
    sources = [source for _, source in rows(day_zero_df, "cohort_date", "source")]
    assert sources == ["other", "ads", "other", "organic", "organic", "ads"]


def reference_drill_down(events, target_date, baseline_date):
    def compute_drop_metrics(segment):
        before, after = (
            {e["user_id"] for e in segment if e["event_date"] == date}
            for date in (baseline_date, target_date)
        )
        return (
            len(before),
            len(after),
            Fraction(len(before) - len(after), len(before)) if before else None,
        )

    def to_label(value):
        return "unknown" if value is None else str(value)

    path = [("all", "all", *compute_drop_metrics(events))]
    while path[-1][2] > path[-1][3]:
        candidates = []
        for dimension in set(AUDIENCE_DIMENSIONS) - {step[0] for step in path}:
            for value in {to_label(event[dimension]) for event in events}:
                before, after, drop_rate = compute_drop_metrics(
                    [event for event in events if to_label(event[dimension]) == value]
                )
                if (
                    2 * (before - after) >= path[-1][2] - path[-1][3]
                    and drop_rate > path[-1][4]
                ):
                    candidates.append(
                        (
                            -drop_rate,
                            after - before,
                            dimension,
                            value,
                            before,
                            after,
                            drop_rate,
                        )
                    )
        if not candidates:
            break
        path.append(min(candidates)[2:])
        events = [
            event for event in events if to_label(event[path[-1][0]]) == path[-1][1]
        ]
    return [
        (depth, *step[:4], step[4] and float(step[4]))
        for depth, step in enumerate(path)
    ]


def test_find_root_cause_matches_python_reference(spark, folder):
    def compute_expected(target_date, baseline_date):
        sql = f"WITH {LOG_CTES} FROM feed WHERE event_date IN ('{target_date}', '{baseline_date}')"
        return reference_drill_down(
            run_sql(sql, folder).to_pylist(), target_date, baseline_date
        )

    assert rows(dashboards.drop_root_cause(spark, folder)) == compute_expected(
        day("05-07"), day("04-30")
    )
    for dates in [
        (day("05-17"), day("05-19")),
        (day("05-14"), day("05-18")),
        (day("05-18"), day("05-14")),
    ]:
        assert rows(
            find_root_cause(dataset.feed(spark, folder), *dates)
        ) == compute_expected(*dates)


def test_find_root_cause_detects_simulated_outage(spark):
    users = [
        (user, ["iOS", "Android"][user % 2], [None, "Ysolt", "Corvath"][user % 3])
        for user in range(60)
    ]
    events = [
        make_feed_action(user, "04-30 12:00", os=os, country=country)
        for user, os, country in users
    ]
    events += [
        make_feed_action(u, "05-07 12:00", os=os, country=c)
        for u, os, c in users
        if (os, c) != ("Android", None)
    ]
    drill_down_df = find_root_cause(
        make_feed_df(spark, events), day("05-07"), day("04-30")
    )
    assert rows(drill_down_df) == [
        (0, "all", "all", 60, 50, 1 / 6),
        (1, "country", "unknown", 20, 10, 0.5),
        (2, "os", "Android", 10, 0, 1.0),
    ]
