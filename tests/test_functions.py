import math
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.functions import dates, hashing, ratios, statistics, text
from feedlens.operators.frames import create_local_df
from feedlens.periods import (
    Period,
    covering_periods,
    from_micros,
    format_date,
    to_micros,
)
from tests.support import utc_time, day, rows


def evaluate_expression(spark, schema, inputs, expression):
    indexed_df = create_local_df(
        spark, [(n, *row) for n, row in enumerate(inputs)], f"n int, {schema}"
    )
    return [value for _, value in rows(indexed_df.select("n", expression))]


def test_ratios_are_exact(spark):
    pairs = [
        (likes, views)
        for views in (1, 3, 32, 100, 160, 800, 20_000)
        for likes in range(120)
    ]
    rounded = evaluate_expression(
        spark, "a long, b long", pairs, ratios.rounded_ratio("a", "b", 4)
    )
    assert rounded == [float(round(Fraction(a, b), 4)) for a, b in pairs]
    percents = evaluate_expression(
        spark, "a long, b long", pairs, ratios.floor_percent("a", "b")
    )
    assert percents == [100 * a // b for a, b in pairs]


def test_ratio_is_null_for_zero_denominator_or_null_input(spark):
    pairs = [(1, 0), (0, 0), (1, None), (None, 1)]
    assert (
        evaluate_expression(
            spark, "a long, b long", pairs, ratios.rounded_ratio("a", "b", 4)
        )
        == [None] * 4
    )


def test_stable_bucket_matches_xxhash64(spark):
    users = [*range(-200, 200), 2**63 - 1, -(2**63), 10_000_021_709]
    expected = [
        xxhash.xxh64_intdigest(user.to_bytes(8, "little", signed=True)) % 50
        for user in users
    ]
    assert (
        evaluate_expression(
            spark, "id long", zip(users), hashing.stable_bucket("id", 50)
        )
        == expected
    )


def test_draws_are_uniform_and_uncorrelated_across_seeds(spark):
    draws_df = spark.range(40_000).select(
        hashing.uniform(1, "id").alias("a"), hashing.uniform(2, "id").alias("b")
    )
    bin_counts = rows(draws_df.groupBy(F.floor(F.col("a") * 10)).count())
    assert bin_counts == [
        (bin_index, pytest.approx(4_000, abs=250)) for bin_index in range(10)
    ]
    assert abs(draws_df.corr("a", "b")) < 0.02


def test_student_t_p_value_matches_closed_forms(spark):
    values = [0.0, 1e-6, -0.5, 1.0, 2.5, -30.0]
    cases = [(t, 1.0, 1 - 2 * math.atan(abs(t)) / math.pi) for t in values]
    cases += [(t, 2.0, 1 - abs(t) / math.sqrt(2 + t * t)) for t in values]
    actual = evaluate_expression(
        spark,
        "t double, df double, p double",
        cases,
        statistics.student_t_p_value("t", "df"),
    )
    assert actual == pytest.approx([p for _, _, p in cases], rel=1e-10)


def test_student_t_p_value_converges_to_normal_for_large_samples(spark):
    values = [1e-5, 0.3, 1.0, 1.96, 6.0]
    actual = evaluate_expression(
        spark, "t double", zip(values), statistics.student_t_p_value("t", F.lit(2e9))
    )
    assert actual == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in values], rel=1e-5, abs=0
    )


def test_normal_tail_is_accurate_for_extreme_z_scores(spark):
    values = [-3.0, 0.0, 1.0, 10.0, 35.0, 500.0]
    actual = evaluate_expression(
        spark, "z double", zip([*values, None]), statistics.normal_tail("z")
    )
    assert actual[:-1] == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in values], rel=1e-10, abs=0
    )
    assert actual[-1] is None


def test_date_functions_use_utc_regardless_of_session_timezone(unhelpful_spark):
    times = [
        utc_time("03-10 05:29:59"),
        utc_time("05-19 23:59:59.999999"),
        utc_time("05-20 00:00"),
        from_micros(-1),
    ]

    def evaluate(expression):
        return evaluate_expression(
            unhelpful_spark, "time timestamp", zip(times), expression
        )

    assert evaluate(dates.event_date()) == [time.date() for time in times]
    assert evaluate(dates.week_start(dates.event_date())) == [
        t.date() - timedelta(t.weekday()) for t in times
    ]
    assert evaluate(dates.shift_timestamp("time", timedelta(days=1))) == [
        time + timedelta(days=1) for time in times
    ]
    hour = timedelta(hours=1)
    hour_starts = [time.replace(minute=0, second=0, microsecond=0) for time in times]
    assert evaluate(dates.floor_time("time", hour)) == hour_starts
    assert (
        evaluate(dates.time_bucket_start(dates.time_bucket_index("time", hour), hour))
        == hour_starts
    )
    assert evaluate(dates.format_report_date(dates.event_date())) == [
        format_date(time.date()) for time in times
    ]


def test_format_number_uses_plain_decimal_notation(spark):
    numbers = [0.0, 100.0, 0.0005, 12_345_678_900.0, None]
    actual = evaluate_expression(
        spark, "x double", zip(numbers), text.format_number("x")
    )
    assert actual == ["0", "100", "0.0005", "12345678900", "n/a"]


def test_periods():
    assert Period.parse("2024-05-12..2024-05-19") == Period.before(day("05-20"), 8)
    assert Period.parse("2024-05-12").dates() == [day("05-12")]
    assert format_date(day("03-02")) == "02 Mar 2024"
    assert to_micros(datetime(1970, 1, 1, 1, tzinfo=timezone(timedelta(hours=1)))) == 0
    assert to_micros(datetime(1970, 1, 1)) == 0
    with pytest.raises(ValueError, match="before its start"):
        Period(day("05-02"), day("05-01"))


@given(st.sets(st.dates(date(2024, 1, 1), date(2024, 3, 1))), st.integers(1, 40))
def test_covering_periods_include_all_dates_and_are_exact_below_limit(
    target_dates, max_periods
):
    periods = covering_periods(target_dates, max_periods)
    covered_dates = [
        covered_date for period in periods for covered_date in period.dates()
    ]
    assert len(periods) <= max_periods
    assert covered_dates == sorted(set(covered_dates) | target_dates)
    assert len(periods) == max_periods or set(covered_dates) == target_dates
