"""Test forecasts against a reference implementation, synthetic patterns and holdout data."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators import damped_trend, forecasting, impact, posterior, series
from feedlens.operators.damped_trend import DampedTrend
from feedlens.operators.forecasting import Folds
from feedlens.operators.frames import create_local_df
from feedlens.operators.scoring import SCORES, compare_models
from feedlens.periods import DAY, Period
from feedlens.plans.forecasts import AUDIENCE_MODEL, CANDIDATE_MODELS, run_dau_forecast
from feedlens.queries import campaigns, dataset
from feedlens.queries import forecasting as queries
from feedlens.queries.dataset import BEFORE_FLASHMOB, FLASHMOB, HISTORY
from feedlens.queries.forecasting_sql import (
    NAIVE_FORECAST_SCORES_SQL,
    DAILY_SLICE_CTES,
    build_slice_calendar_sql,
)
from tests.support import make_feed_action, utc_time, day, rows, run_sql, write_tables

WEEKLY_PATTERN = np.array([130, 120, 90, 95, 100, 100, 110], float)
DATASET_FIXTURES = ["realistic_tables", "awkward_tables", "empty_logs"]


def make_weekly_series(days):
    return np.resize(WEEKLY_PATTERN, days)


def make_series_df(spark, **series_by_name):
    points = [
        (name, HISTORY.start + offset * DAY, None if np.isnan(value) else float(value))
        for name, values in series_by_name.items()
        for offset, value in enumerate(values)
    ]
    return create_local_df(
        spark, points, "name string, event_date date, value double"
    ).repartition(3)


def collect_by_name(df, *columns):
    rows_by_name = {}
    for name, _, *values in rows(df, "name", "event_date", *columns):
        rows_by_name.setdefault(name, []).append(values)
    return {name: np.array(values, float).T for name, values in rows_by_name.items()}


def assert_valid_intervals(df):
    assert all(
        0 <= lower <= point <= upper < np.inf
        for lower, point, upper in rows(df, "lower", "forecast", "upper")
    )


def reference_damped_trend(values, alpha, beta, gamma):
    slope, intercept = np.polyfit(range(len(values)), values, 1)
    detrended = [value - intercept - slope * t for t, value in enumerate(values)]
    season, level, trend, sse = [np.mean(detrended[w::7]) for w in range(7)], 0, 0, 0
    for t, y in enumerate(detrended):
        error = y - level - 0.8 * trend - season[t % 7]
        level, trend, sse = (
            level + 0.8 * trend + alpha * error,
            0.8 * trend + beta * error,
            sse + error**2,
        )
        season[t % 7] += gamma * error
    future = enumerate(range(len(values), len(values) + 28), 1)
    return sse, [
        intercept + slope * t + level + 4 * trend * (1 - 0.8**h) + season[t % 7]
        for h, t in future
    ]


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_damped_trend_matches_python_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    histories = run_sql(
        f"""WITH {DAILY_SLICE_CTES} SELECT dimension, dimension_value, list(coalesce(dau, 0) ORDER BY event_date)
        FROM {build_slice_calendar_sql("'2024-03-02'", "'2024-05-19'")} GROUP BY ALL HAVING count(dau) > 0""",
        folder,
    )
    grid = list(product((0.1, 0.3, 0.6), (0.0, 0.05), (0.0, 0.1, 0.3)))
    expected_search, expected_avg = [], []
    for *key, values in sorted(zip(*histories.to_pydict().values())):
        errors, paths = map(
            np.array, zip(*[reference_damped_trend(values, *params) for params in grid])
        )
        best_index = np.argmax(errors <= errors.min() + 1e-9 * (1 + errors.min()))
        expected_search += [
            (*key, *grid[n], pytest.approx(errors[n], rel=1e-10), n == best_index)
            for n in range(18)
        ]
        averaged = np.maximum(
            np.average(paths, 0, ((errors + 1e-9) / (errors.min() + 1e-9)) ** -39.5), 0
        )
        expected_avg += [
            (*key, HISTORY.end + h * DAY, pytest.approx(x, abs=1e-7))
            for h, x in enumerate(averaged, 1)
        ]
    assert rows(queries.damped_trend_search(spark, folder)) == expected_search
    assert rows(queries.averaged_forecast(spark, folder)) == expected_avg


def test_forecast_extrapolates_simple_patterns_and_handles_degenerate_series(spark):
    with_gaps = make_weekly_series(79)
    with_gaps[[0, 10, 11, 78]] = np.nan
    history_df = make_series_df(
        spark,
        weekly=make_weekly_series(79),
        holed=with_gaps,
        zero=np.zeros(79),
        falling=np.linspace(400, 0, 79),
        single=[5.0],
        unknown=[np.nan] * 9,
    )
    forecast_df = forecasting.forecast(history_df, ["name"])
    forecasts = collect_by_name(forecast_df, "forecast")
    assert forecasts["weekly"][0] == pytest.approx(make_weekly_series(107)[79:])
    assert forecasts["holed"][0] == pytest.approx(make_weekly_series(107)[79:])
    assert forecasts["zero"][0] == pytest.approx(np.zeros(28))
    assert forecasts["falling"][0][0] < 10 and forecasts["falling"][
        0
    ].mean() == pytest.approx(400 * 13.5 / 78 / 2, rel=0.1)
    assert forecasts["single"][0] == pytest.approx(np.full(28, 5))
    assert np.isnan(forecasts["unknown"]).all()
    assert_valid_intervals(forecast_df.where(F.col("name") != "unknown"))


SHOCKS = {
    "burst": [1_500 if offset in (33, 65) else 30 for offset in range(79)],
    "drop": [200] * 74 + [40] * 5,
    "rise": [40] * 75 + [160] * 4,
}


@pytest.mark.parametrize("dau", SHOCKS.values(), ids=SHOCKS)
def test_standard_forecasts_stay_near_recent_level_after_shock(spark, tmp_path, dau):
    visits = [
        make_feed_action(user, utc_time("03-02 12:00") + n * DAY)
        for n, users in enumerate(dau)
        for user in range(users)
    ]
    folder = write_tables(tmp_path, feed_actions=visits)
    recent_mean = np.mean(dau[-28:])
    pre_campaign_mean = np.mean(dau[27:41])
    campaign_forecast_df = queries.campaign_regressor_forecast(spark, folder)
    best_model_df = queries.dau_forecast_job(spark, folder).where("is_best")
    assert all(
        error <= 1.5 * naive
        for error, naive in rows(best_model_df, "backtest_wmape", "baseline_wmape")
    )
    for forecast_df, column, level, factor in [
        (
            queries.slice_forecasts(spark, folder).where("metric = 'dau'"),
            "forecast",
            recent_mean,
            2,
        ),
        (
            campaign_forecast_df.where("metric = 'dau' AND os = 'iOS'"),
            "baseline",
            recent_mean,
            2,
        ),
        (best_model_df, "forecast", recent_mean, 1.5),
        (
            campaigns.lasting_effect(spark, folder).where("metric = 'dau'"),
            "forecast",
            pre_campaign_mean,
            2,
        ),
    ]:
        assert 1 / factor <= np.mean(rows(forecast_df, column)) / level <= factor


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 10**9), min_size=7, max_size=79),
    st.sampled_from([DampedTrend(), AUDIENCE_MODEL, impact.PRE_CAMPAIGN_MODEL]),
    st.sampled_from(forecasting.ESTIMATORS),
)
@settings(deadline=None, max_examples=300)
def test_forecast_mean_stays_within_max_shift_of_recent_level(values, model, estimator):
    history = np.array([values], float)
    fitted = damped_trend.fit(
        model, history, np.empty((1, 0, len(values) + 21)), model.grid()
    )
    baseline, _, deviation = damped_trend.predict(model, fitted, history, estimator)
    level = np.mean(values[-model.recent_days :])
    assert level / model.max_shift <= baseline.mean() <= level * model.max_shift
    assert baseline.min() >= 0 and np.isfinite(deviation).all()


def test_forecast_preserves_weekly_peaks_and_small_shifts_but_damps_large_shifts(spark):
    peaks = np.resize([900.0, 1, 1, 1, 1, 1, 1], 107)
    small_shift, large_shift = (
        np.where(np.arange(79) < 72, 100.0, level) for level in (150, 1_000)
    )
    history_df = make_series_df(
        spark, peaks=peaks[:79], modest=small_shift, sudden=large_shift
    )
    forecasts = collect_by_name(
        forecasting.forecast(history_df, ["name"]), "forecast", "upper"
    )
    assert forecasts["peaks"][0] == pytest.approx(peaks[79:])
    assert forecasts["modest"][0].min() > 140
    forecast, upper = forecasts["sudden"]
    assert forecast[0] > 850 and forecast[-1] < 550 and upper.min() > 1_000


def test_prediction_intervals_cover_about_90_percent_of_holdout(spark):
    rng = np.random.default_rng(0)
    actuals = {
        f"s{n}": make_weekly_series(107)
        + rng.normal(0, 6, 107)
        + np.cumsum(rng.normal(0, 1, 107))
        for n in range(60)
    }
    history_df = make_series_df(
        spark, **{name: values[:79] for name, values in actuals.items()}
    )
    draws_df = posterior.posterior_draws(history_df, ["name"])
    for intervals_df in (
        forecasting.forecast(history_df, ["name"]),
        posterior.posterior_bands(draws_df, ["name"]),
    ):
        bounds = collect_by_name(intervals_df, "lower", "upper")
        covered = [
            (lower <= actuals[name][79:]) & (actuals[name][79:] <= upper)
            for name, (lower, upper) in bounds.items()
        ]
        assert 0.85 < np.mean(covered) < 0.95


def test_regressor_recovers_simulated_lift(spark):
    values = (
        make_weekly_series(79)
        + 0.5 * np.arange(79)
        + np.random.default_rng(1).normal(0, 1, 79)
    )
    values[41:48] += 80
    planned_campaign = Period(day("06-03"), day("06-07"))
    extended_df = series.future_frame(
        make_series_df(spark, a=values), ["name"], ["value"], HISTORY.end, 28
    )
    flagged_df = extended_df.withColumn(
        "flashmob", series.period_flag(FLASHMOB, planned_campaign)
    )
    forecast, baseline = collect_by_name(
        forecasting.forecast(flagged_df, ["name"], 28, ["flashmob"]),
        "forecast",
        "baseline",
    )["a"]
    assert forecast[14:19] - baseline[14:19] == pytest.approx(np.full(5, 80), abs=2)
    assert list(np.delete(forecast, range(14, 19))) == list(
        np.delete(baseline, range(14, 19))
    )


def test_backtest_folds_do_not_leak_future_data(spark):
    values = make_weekly_series(79) + np.random.default_rng(2).normal(0, 5, 79)
    history_df = make_series_df(
        spark, a=values, b=np.where(np.arange(79) < 30, values, 1e6)
    )
    predicted = {}
    for name, train_days, _, value in rows(
        forecasting.backtest(history_df, ["name"]),
        "name",
        "train_days",
        "horizon",
        "forecast",
    ):
        predicted.setdefault((name, train_days), []).append(value)
    assert set(predicted) == set(product("ab", range(7, 52)))
    assert [
        days for days in range(7, 52) if predicted["a", days] == predicted["b", days]
    ] == list(range(7, 31))
    expected = collect_by_name(
        forecasting.forecast(make_series_df(spark, a=values[:30]), ["name"]), "forecast"
    )
    assert predicted["a", 30] == pytest.approx(expected["a"][0])


def test_backtest_respects_fold_settings_and_skips_short_series(spark):
    history_df = make_series_df(
        spark, long=make_weekly_series(30), short=make_weekly_series(20)
    )
    folds_df = forecasting.backtest(
        history_df, ["name"], Folds(min_train=14, horizon=7, step=4)
    )
    assert rows(folds_df.groupBy("name", "train_days").count()) == [
        ("long", days, 7) for days in (14, 18, 22)
    ]


def test_model_selection_breaks_ties_alphabetically_and_excludes_baselines(spark):
    scores = [
        (model, *[error] * len(SCORES))
        for model, error in [("b", 2.0), ("a", 2.0), ("c", None), ("naive", 1.0)]
    ]
    scores_df = create_local_df(
        spark, scores, "model string, " + ", ".join(f"{name} double" for name in SCORES)
    )
    assert rows(
        compare_models(scores_df, [], ["c", "b", "a"], ["naive"]), "winner"
    ) == [("a",)] * len(SCORES)


def test_posterior_chains_converge_reproducibly_and_recover_sigma(spark):
    values = np.expm1(
        np.log(make_weekly_series(79)) + np.random.default_rng(3).normal(0, 0.4, 79)
    )
    history_df = make_series_df(spark, a=values)
    draws_df = posterior.posterior_draws(history_df, ["name"])
    diagnostics = {
        name: stats
        for name, *stats in rows(
            posterior.convergence(draws_df, ["name"]), "parameter", "mean", "r_hat"
        )
    }
    assert diagnostics["sigma"][0] == pytest.approx(0.4, abs=0.07)
    assert all(r_hat < posterior.RHAT_THRESHOLD for _, r_hat in diagnostics.values())
    lower, point, upper = collect_by_name(
        posterior.posterior_bands(draws_df, ["name"]), "lower", "forecast", "upper"
    )["a"]
    assert (upper - point > 1.3 * (point - lower)).all()
    assert rows(posterior.posterior_draws(history_df.repartition(2), ["name"])) == rows(
        draws_df
    )

    unconverged_df = draws_df.withColumn("sigma", F.col("sigma") + F.col("chain"))
    assert (
        dict(
            rows(posterior.convergence(unconverged_df, ["name"]), "parameter", "r_hat")
        )["sigma"]
        > 2
    )


def test_forecasts_outperform_seasonal_naive_on_realistic_tables(
    spark, realistic_tables
):
    backtest = queries.forecast_backtest(spark, realistic_tables).toPandas()
    assert len(backtest) == 12 * 45 * 28
    errors = backtest[["forecast", "last_week"]].sub(backtest.actual, axis=0).abs()
    totals = errors.groupby([backtest.os, backtest.metric]).sum()
    assert (
        totals.forecast < 1.1 * totals.last_week
    ).all() and totals.forecast.sum() < totals.last_week.sum()

    comparison = queries.forecast_model_comparison(spark, realistic_tables).toPandas()
    assert (
        comparison.winner == comparison[sorted(CANDIDATE_MODELS)].idxmin(axis=1)
    ).all()
    assert (
        comparison[CANDIDATE_MODELS].min(axis=1) <= 1.2 * comparison.last_week + 0.1
    ).all()


def test_score_differences_match_model_comparison_and_naive_scores(
    spark, awkward_tables
):
    keys = ["dimension", "dimension_value"]
    differences_df = queries.forecast_score_differences(spark, awkward_tables)
    scores = differences_df.toPandas().set_index(["score", *keys]).sort_index()
    assert list(scores) == [
        "last_week",
        *CANDIDATE_MODELS,
        "plain_diff",
        "flashmob_diff",
    ]
    assert scores.plain_diff.equals(scores.best - scores.averaged)
    assert scores.flashmob_diff.equals(scores.best_flashmob - scores.averaged_flashmob)
    comparison = (
        queries.forecast_model_comparison(spark, awkward_tables)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert np.allclose(
        scores.loc["mae"][CANDIDATE_MODELS], comparison[CANDIDATE_MODELS]
    )
    naive = (
        run_sql(NAIVE_FORECAST_SCORES_SQL, awkward_tables)
        .to_pandas()
        .query("model == 'last_week'")
        .sort_values(keys)
    )
    for score in SCORES:
        assert np.allclose(scores.loc[score].last_week, naive[score], equal_nan=True)


def test_forecasts_stay_near_recent_level_on_realistic_tables(spark, realistic_tables):
    means_df = (
        queries.slice_forecasts(spark, realistic_tables)
        .groupBy("dimension", "dimension_value", "metric", "recent_mean")
        .agg(F.avg("forecast").alias("mean"))
    )
    assert all(
        0.5 < mean / recent < 2
        for recent, mean in rows(means_df, "recent_mean", "mean")
        if recent > 0
    )
    forecasts = queries.campaign_regressor_forecast(spark, realistic_tables).toPandas()
    no_campaign = forecasts.query("flashmob + ads == 0")
    flashmob = forecasts.query("flashmob == 1")
    assert (no_campaign.forecast == no_campaign.baseline).all()
    assert len(flashmob) == 8 * 7 and (flashmob.forecast > flashmob.baseline).all()


def test_dau_job_writes_backtest_predictions_coverage_and_scores(
    spark, realistic_tables, tmp_path
):
    result_df = run_dau_forecast(
        spark, dataset.feed(spark, realistic_tables), str(tmp_path), HISTORY, [FLASHMOB]
    )
    folds = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    wmape = (folds.actual - folds.forecast).abs().groupby(
        folds.model
    ).sum() / folds.groupby("model").actual.sum()
    assert rows(
        result_df.select(
            "model", "backtest_wmape", "baseline_wmape", "is_best"
        ).distinct()
    ) == [
        (
            model,
            pytest.approx(wmape[model]),
            pytest.approx(wmape["last_week"]),
            model == wmape[CANDIDATE_MODELS].idxmin(),
        )
        for model in sorted(CANDIDATE_MODELS)
    ]
    coverage_df = spark.read.parquet(f"{tmp_path}/coverage")
    assert rows(coverage_df, "first_date", "last_date", "backtest_folds") == [
        (HISTORY.start, HISTORY.end, 45)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/scores").dropna(), "metric") == sorted(
        zip(SCORES)
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES[1:])
def test_standard_forecasts_are_complete_and_finite_on_sparse_tables(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    slice_count = queries.forecast_model_comparison(spark, folder).dropna().count()
    assert queries.forecast_backtest(spark, folder).dropna().count() == 12 * 45 * 28
    for query, series_count in [
        (queries.dau_forecast_job, 4),
        (queries.campaign_regressor_forecast, 8),
        (queries.slice_forecasts, 4 * slice_count),
        (queries.posterior_forecast_draws, slice_count),
    ]:
        intervals = rows(query(spark, folder), "lower", "forecast", "upper")
        assert len(intervals) == 28 * series_count
        assert all(
            0 <= lower <= point <= upper < np.inf for lower, point, upper in intervals
        )


def test_simulated_campaign_has_measurable_lift_and_no_lasting_effect(spark):
    values = 1_000 + np.random.default_rng(4).normal(0, 10, 61)
    values[41:48] *= 2
    history_df = make_series_df(spark, a=values)
    effect = impact.average_effects(
        impact.filter_campaign_periods(history_df, BEFORE_FLASHMOB, FLASHMOB), ["name"]
    ).first()
    assert effect.rel_effect == pytest.approx(1, abs=0.03) and effect.p_value < 1e-9
    verdicts = rows(
        impact.lasting_effect(history_df, ["name"], FLASHMOB, 21),
        "event_date",
        "phase",
        "verdict",
    )
    assert [row[1:] for row in verdicts[:7]] == [("during", "above")] * 7
    assert [row[1:] for row in verdicts[7:]].count(("after", "inside")) >= 10
    assert verdicts[-1] == (day("05-02"), "after", None)


def test_average_effects_handle_constant_or_missing_training_data(spark):
    gap = [np.nan] * 41
    history_df = make_series_df(
        spark,
        moved=[5] * 41 + [6] * 7,
        same=[5] * 48,
        unknown=gap + [1] * 7,
        once=gap[1:] + [3] * 8,
    )
    effects_df = impact.average_effects(
        impact.filter_campaign_periods(history_df, BEFORE_FLASHMOB, FLASHMOB), ["name"]
    )
    assert rows(effects_df, "name", "predicted_avg", "upper", "p_value") == [
        ("moved", 5, 5, 0),
        ("once", 3, None, None),
        ("same", 5, 5, None),
        ("unknown", None, None, None),
    ]


@pytest.mark.parametrize("tables", DATASET_FIXTURES[:2])
def test_flashmob_effects_and_verdicts_match_daily_series(spark, request, tables):
    folder = request.getfixturevalue(tables)
    daily = (
        queries.metric_series(spark, folder)
        .where(F.col("dimension") == "all")
        .toPandas()
    )
    daily = daily.pivot(index="event_date", columns="metric", values="value")
    before, during = (
        daily.loc[period.start : period.end] for period in (BEFORE_FLASHMOB, FLASHMOB)
    )
    effects = campaigns.campaign_impact_job(spark, folder).collect()
    assert sorted(effect.metric for effect in effects) == sorted(series.METRICS)
    for effect in effects:
        training = before[effect.metric]
        assert (effect.pre_avg, effect.actual_avg) == pytest.approx(
            (training.mean(), during[effect.metric].mean())
        )
        assert effect.predicted_avg == pytest.approx(
            training.mean(), abs=0.01 * training.std()
        )
        assert 0.9 < (effect.upper - effect.predicted_avg) / training.std() < 1.1
        assert (effect.p_value < 0.025) == (
            not effect.lower <= effect.actual_avg <= effect.upper
        )
    daily_effects = campaigns.lasting_effect(spark, folder).collect()
    assert len(daily_effects) == 5 * 21
    for row in daily_effects:
        actual = daily.loc[row.event_date, row.metric]
        if np.isnan(actual) or row.event_date > campaigns.ASSESSED_THROUGH:
            assert (row.actual, row.verdict) == (None, None)
        else:
            verdict = (
                "below"
                if actual < row.lower
                else "above" if actual > row.upper else "inside"
            )
            assert (row.actual, row.verdict) == (pytest.approx(actual), verdict)


def test_flashmob_has_no_effect_on_empty_logs(spark, empty_logs):
    effects = dict(
        rows(campaigns.campaign_impact_job(spark, empty_logs), "metric", "abs_effect")
    )
    assert effects == {"dau": 0, "posts": 0, "views": 0, "likes": 0, "post_ctr": None}
    assert (
        campaigns.lasting_effect(spark, empty_logs)
        .where(F.col("verdict") == "inside")
        .count()
        == 4 * 20
    )
