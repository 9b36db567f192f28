"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import csv
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from statistics import NormalDist, mean, stdev

import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens.operators.frames import create_local_df
from feedlens.plans import (
    alerts,
    dashboards,
    experiments,
    ingest,
    morning_reports,
    slice_report,
)
from feedlens.plans.campaigns import run_campaign_impact
from feedlens.plans.forecasts import run_slice_forecast
from feedlens.plans.power_study import run_power_study
from feedlens.plans.user_summary import merge_user_summary
from feedlens.queries import (
    campaigns_sql,
    dashboards_sql,
    dataset,
    engagement_sql,
    experiments_sql,
    reporting_sql,
)
from feedlens.queries.dataset import BASELINE_WEEK, EXPERIMENT_WEEK, RUN_DATE
from feedlens.sources import files, schemas
from feedlens.sources.logs import read_feed, read_lines, read_messages
from feedlens.sources.outbox import Outbox
from feedlens.sources.schemas import SchemaError
from feedlens.sources.tables import PartitionedTable, Table, open_partitioned_table
from tests.support import (
    make_feed_action,
    assert_matches_sql,
    utc_time,
    day,
    make_feed_df,
    message,
    make_messages_df,
    rows,
    stopped_at,
    list_data_files,
)


@pytest.fixture
def small_logs(spark):
    """Logs in which users 1 and 2 use both products, 3 only uses the feed, 4 only sends and 5 only receives."""
    noon = "05-19 12:00"
    feed = [
        make_feed_action(1, noon),
        make_feed_action(1, noon),
        make_feed_action(1, noon, "like"),
        make_feed_action(1, "05-18 12:00"),
    ]
    feed += [make_feed_action(user, noon, os="Android") for user in (2, 3, 3, 3)] + [
        make_feed_action(3, noon, "like", os="Android")
    ]
    messages = [message(1, receiver, noon) for receiver in (2, 2, 5)] + [
        message(2, 1, noon, os="Android"),
        message(4, 1, noon),
    ]
    return make_feed_df(spark, feed), make_messages_df(spark, messages)


@pytest.fixture
def awkward_logs(spark, awkward_tables):
    return dataset.read_logs(spark, awkward_tables)


def read_output(spark, output_dir, name):
    return spark.read.parquet(f"{output_dir}/{name}")


@pytest.mark.parametrize("target", ["{}/report", "table:slice_report"])
def test_daily_load_overwrites_only_its_partition(spark, small_logs, tmp_path, target):
    target = target.format(tmp_path)
    previous_rows = rows(
        slice_report.load_daily_report(spark, day("05-19"), *small_logs, target)
    )
    for _ in range(2):
        report_df = slice_report.load_daily_report(spark, RUN_DATE, *small_logs, target)
    assert [row[2:] for row in rows(report_df.where(F.col("dimension") == "os"))] == [
        ("Android", 4, 1, 2, 1, 1, 1),
        ("iOS", 2, 1, 2, 4, 2, 3),
        ("unknown", 0, 0, 1, 0, 1, 0),
    ]
    assert rows(
        slice_report.backfill_report(spark, *small_logs, target)
    ) == previous_rows + rows(report_df)


def test_schema_mismatch_fails_job_before_writing(spark, small_logs, tmp_path):
    feed, messages = small_logs
    with pytest.raises(SchemaError, match="message log: column receiver_id is missing"):
        slice_report.load_daily_report(
            spark, RUN_DATE, feed, messages.drop("receiver_id"), f"{tmp_path}/report"
        )
    assert list(tmp_path.iterdir()) == []


def test_resumed_backfill_loads_only_unfinished_partitions(
    spark, awkward_logs, awkward_tables, tmp_path
):
    with stopped_at(PartitionedTable, "mark_finished", call=2):
        slice_report.backfill_report(
            spark, *awkward_logs, str(tmp_path), dates_per_step=30
        )
    written_files = sorted(list_data_files(tmp_path))
    finished_files = {
        name
        for name in written_files
        if (tmp_path / name).with_name("_FINISHED").exists()
    }
    assert 0 < len(finished_files) < len(written_files)

    report_df = slice_report.backfill_report(spark, *awkward_logs, str(tmp_path))
    assert_matches_sql(report_df, reporting_sql.FULL_SLICE_REPORT_SQL, awkward_tables)
    assert list_data_files(tmp_path) & set(written_files) == finished_files


@pytest.mark.parametrize("target", ["{}/report", "table:cut_report"])
def test_backfill_reloads_partition_left_partial_by_arrival_cutoff(
    spark, tmp_path, target
):
    target, cutoff = target.format(tmp_path), utc_time("05-01 07:00")
    logs = make_feed_df(
        spark, [make_feed_action(1, f"05-01 {hour}:00") for hour in ("06", "12", "18")]
    ), make_messages_df(spark, [])

    def backfill_views(arrived_before):
        return set(
            rows(
                slice_report.backfill_report(
                    spark, *logs, target, arrived_before=arrived_before
                ),
                "views",
            )
        )

    assert backfill_views(cutoff) == {(1,)}
    assert (
        open_partitioned_table(spark, target, slice_report.REPORT_SCHEMA).unfinished(
            [day("05-01")], cutoff
        )
        == []
    )
    assert backfill_views(None) == backfill_views(cutoff) == {(3,)}


def test_restatement_rewrites_only_affected_partitions_and_drops_stale_slices(
    spark, tmp_path
):
    cutoff = utc_time("05-04 07:00")
    target = str(tmp_path)
    events = [make_feed_action(1, "05-01 10:00"), make_feed_action(1, "05-02 10:00")]
    events.append(
        make_feed_action(1, "05-02 11:00", "hide", os="Android", loaded_at=cutoff)
    )
    logs = make_feed_df(spark, events), make_messages_df(spark, [])
    slice_report.backfill_report(spark, *logs, target, arrived_before=cutoff)
    files_before = list_data_files(target)

    restated_df = slice_report.restate_report(
        spark, *logs, target, arrived_since=cutoff
    )
    restated_rows = rows(restated_df.drop("change"))
    assert rows(
        restated_df.where(F.col("dimension") == "os"),
        "event_date",
        "dimension_value",
        "change",
    ) == [
        (day("05-01"), "iOS", "unchanged"),
        (day("05-02"), "Android", "inserted"),
    ]
    assert {name.split("/")[0] for name in files_before & list_data_files(target)} == {
        "event_date=2024-05-01"
    }
    rerun_df = slice_report.restate_report(spark, *logs, target, arrived_since=cutoff)
    assert rows(rerun_df) == [(*row, "unchanged") for row in restated_rows]


def test_user_summary_merge_handles_interruptions_reruns_and_partial_months(
    spark, awkward_logs, awkward_tables, tmp_path
):
    merge_user_summary(
        spark, *awkward_logs, str(tmp_path), arrived_before=utc_time("03-15 12:00")
    )
    with stopped_at(files, "touch", call=2):
        merge_user_summary(spark, *awkward_logs, str(tmp_path))
    for _ in range(2):
        summary_df = merge_user_summary(spark, *awkward_logs, str(tmp_path))
        assert_matches_sql(summary_df, reporting_sql.USER_SUMMARY_SQL, awkward_tables)


def test_user_summary_merge_includes_events_from_lagging_log(spark, tmp_path):
    feed = make_feed_df(spark, [make_feed_action(1, "05-01 12:00")])
    early = message(1, 2, "05-01 10:00")
    late = message(2, 1, "05-01 11:00")
    for messages in ([], [early], [early, late], [early, late]):
        summary_df = merge_user_summary(
            spark, feed, make_messages_df(spark, messages), str(tmp_path)
        )
    assert rows(summary_df, "user_id", "views", "messages") == [(1, 1, 1), (2, 0, 1)]


def test_feed_report_retry_sends_each_message_once(spark, small_logs, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    with stopped_at(Outbox, "post", call=2):
        morning_reports.send_feed_report(
            spark, RUN_DATE, small_logs[0], outbox.location
        )
    for _ in range(2):
        morning_reports.send_feed_report(
            spark, RUN_DATE, small_logs[0], outbox.location
        )
    assert rows(outbox.read("feed_digest"), "message") == [
        ("Feed report for 19 May 2024\nDAU: 3\nViews: 6\nLikes: 2\nCTR: 0.3333",)
    ]
    assert rows(outbox.read("feed_trend"), "message") == [
        ("Feed metrics from 12 May 2024 to 19 May 2024",)
    ]
    charts = spark.read.parquet(outbox.attachment("feed_trend", "2024-05-19"))
    assert rows(charts.groupBy("section").count()) == [
        ("ctr", 2),
        ("dau", 2),
        ("likes", 2),
        ("views", 2),
    ]


def test_app_report_retry_completes_all_outputs(spark, small_logs, tmp_path):
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    export_dir = tmp_path / "exports"
    with stopped_at(Outbox, "post", call=2):
        morning_reports.send_app_report(
            spark, RUN_DATE, *small_logs, outbox.location, str(export_dir)
        )
    for _ in range(2):
        morning_reports.send_app_report(
            spark, RUN_DATE, *small_logs, outbox.location, str(export_dir)
        )
    digest = "App report for 19 May 2024\nUsers of both products: 2\nMessages: 5\nFeed DAU: 3\nViews: 6\nLikes: 2"
    assert rows(outbox.read("app_digest"), "message") == [(f"{digest}\nCTR: 0.3333",)]
    items = morning_reports.read_app_report(spark, RUN_DATE, outbox.location).collect()
    chart_row_counts = {
        "dau": 16,
        "feed": 16,
        "ctr": 8,
        "feed_traffic": 16,
        "messenger_traffic": 16,
        "messenger": 8,
    }
    expected = [
        ("digest", None),
        ("heading", None),
        *chart_row_counts.items(),
        ("file", 4),
    ]
    assert [(item.position, (item.item, item.records)) for item in items] == list(
        enumerate(expected, 1)
    )
    assert all(
        item.message.endswith(" from 12 May 2024 to 19 May 2024") for item in items[1:]
    )
    assert (
        items[8].message.startswith("user_info_12_May_2024-19_May_2024")
        and Path(items[8].location).is_dir()
    )
    assert [
        value
        for _, value in rows(
            spark.read.parquet(items[7].location), "event_date", "value"
        )
    ] == [0] * 7 + [5]
    published_files = list_data_files(tmp_path)
    morning_reports.send_app_report(
        spark,
        RUN_DATE,
        make_feed_df(spark, []),
        small_logs[1],
        outbox.location,
        str(export_dir),
    )
    assert list_data_files(tmp_path) == published_files
    part_files = sorted(
        (export_dir / "user_info_12_May_2024-19_May_2024").glob("part-*")
    )
    csv_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [
        (row["event_date"], row["user_id"], row["views"], row["messages"])
        for row in csv_rows
    ] == [
        ("2024-05-18", "1", "1", "0"),
        ("2024-05-19", "1", "2", "2"),
        ("2024-05-19", "2", "1", "1"),
        ("2024-05-19", "3", "3", "0"),
    ]
    digests_df = morning_reports.catch_up_digests(
        spark, utc_time("05-25 11:00"), *small_logs, outbox.location
    )
    assert rows(digests_df, "event_date", "run_date") == [
        (day("05-18"), day("05-25")),
        (day("05-19"), RUN_DATE),
    ]


def make_view_events(today_counts, yesterday_counts):
    return [
        make_feed_action(1, utc_time(start) + timedelta(seconds=offset))
        for start, counts in [
            ("05-19 17:52", today_counts),
            ("05-18 17:52", yesterday_counts),
        ]
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("today", "yesterday", "options", "fires"),
    [
        ([8, 10, 12], [12, 12, 12], {}, False),
        ([8, 10, 12], [13, 13, 13], {}, True),
        ([8, 10, 12], [13, 13, 13], {"band_width": 2}, False),
        ([10, 10, 10], [11], {}, True),
        ([10, 10, 100], [10, 10, 10], {}, False),
        ([10, 10, 100], [10, 10, 10], {"band": "previous"}, True),
        ([10], [50, 50], {}, False),
        ([8, 10, 12], [], {}, False),
    ],
)
def test_alert_fires_only_outside_band(
    spark, tmp_path, today, yesterday, options, fires
):
    logs = make_feed_df(spark, make_view_events(today, yesterday)), make_messages_df(
        spark, []
    )
    checks_df = alerts.check_for_alerts(
        spark, utc_time("05-19 18:07"), *logs, str(tmp_path), **options
    )
    assert checks_df.count() == 12
    assert (
        rows(checks_df.where("is_alert"), "os", "metric") == [("iOS", "views")] * fires
    )


def test_alert_check_retry_writes_each_alert_and_chart_once(spark, tmp_path):
    logs = make_feed_df(spark, make_view_events([1, 2], [9])), make_messages_df(
        spark, []
    )
    outbox = Outbox(spark, str(tmp_path))
    for _ in range(2):
        alerts.check_for_alerts(spark, utc_time("05-19 18:00"), *logs, outbox.location)
    assert rows(outbox.read("alerts"), "message") == [
        ("Alert: views on iOS is 3, against 9 a day earlier (-67%)",)
    ]
    chart = spark.read.parquet(outbox.attachment("alerts", "20240519T174500"))
    assert rows(chart) == [
        ("iOS", "views", utc_time("05-19 17:52"), 1),
        ("iOS", "views", utc_time("05-19 17:52:01"), 2),
    ]


def test_ingest_is_idempotent_across_overlapping_and_interrupted_loads(
    spark, awkward_tables, tmp_path
):
    lines = read_lines(spark, dataset.table_path(awkward_tables, "feed_lines"))
    target = f"{tmp_path}/feed"
    quarantine = f"{tmp_path}/quarantine"
    ingest.load_feed_lines(
        spark, lines.where(F.col("line_id") < 20), target, quarantine
    )
    with stopped_at(Table, "append"):
        ingest.load_feed_lines(spark, lines, target, quarantine)
    for _ in range(2):
        result_df = ingest.load_feed_lines(spark, lines, target, quarantine)
        assert_matches_sql(
            result_df, reporting_sql.PARSED_FEED_LINES_SQL, awkward_tables
        )

    assert Path(target, "event_date=2024-05-20").is_dir()
    assert (
        read_feed(spark, target).count()
        == result_df.where(F.col("status") == "loaded").count()
    )
    rejected_df = lines.join(
        result_df.where(F.col("status") != "loaded").select("line_id", "status"),
        "line_id",
    )
    assert rows(spark.read.parquet(quarantine), *lines.columns, "reason") == rows(
        rejected_df
    )


def test_message_lines_load_into_catalog_table(spark, tmp_path):
    lines = create_local_df(
        spark,
        [(1, "a.tsv", "1\t\\N\t2024-05-20 01:02:03\t\tads\t0\t-1")],
        schemas.LINES_SCHEMA,
    )
    for _ in range(2):
        result_df = ingest.load_message_lines(
            spark, lines, "table:loaded_messages", str(tmp_path)
        )
    assert rows(result_df) == [
        (1, "loaded", 1, None, utc_time("05-20 01:02:03"), "", "ads", 0, -1)
    ]


def test_aa_job_writes_all_p_values_and_histogram(spark, realistic_tables, tmp_path):
    feed = dataset.feed(spark, realistic_tables)
    result = experiments.run_aa_test(
        spark, feed, str(tmp_path), BASELINE_WEEK, (2, 3), 20, replicates=500
    ).first()
    p_values = [p for (p,) in rows(read_output(spark, tmp_path, "p_values"), "p")]
    assert (result.sample_size, len(p_values)) == (20, 500)
    assert result.significant_percent == sum(p <= 0.05 for p in p_values) / 5
    bin_counts = [
        sum(min(int(100 * p), 99) == bin_index for p in p_values)
        for bin_index in range(100)
    ]
    assert rows(
        read_output(spark, tmp_path, "p_value_histogram"), "bin", "hits"
    ) == list(enumerate(bin_counts))
    bandwidth = stdev(p_values) * 500**-0.2
    expected_kde = [
        mean(NormalDist(p, bandwidth).pdf(i / 199) for p in p_values)
        for i in range(200)
    ]
    actual_kde = rows(read_output(spark, tmp_path, "p_value_density"), "x", "density")
    assert actual_kde == [
        (i / 199, pytest.approx(density)) for i, density in enumerate(expected_kde)
    ]
    group_totals = rows(
        read_output(spark, tmp_path, "ctr_histograms").groupBy("exp_group").sum("count")
    )
    assert group_totals == [(2, result.control_users), (3, result.test_users)]


def test_density_is_null_at_all_grid_points_for_undefined_p_values(spark, tmp_path):
    experiments.run_aa_test(
        spark,
        make_feed_df(spark, []),
        str(tmp_path),
        BASELINE_WEEK,
        (2, 3),
        replicates=10,
    )
    assert rows(read_output(spark, tmp_path, "p_value_density")) == [
        (n, n / 199, 0, None, None) for n in range(200)
    ]


def reference_histogram(groups):
    low = min(map(min, groups.values()))
    high = max(map(max, groups.values()))
    bins = {
        group: [min(49, int(50 * (x - low) / (high - low) + 1e-9)) for x in xs]
        for group, xs in groups.items()
    }
    return [
        (group, bin_index, low, high, bins[group].count(bin_index))
        for group in groups
        for bin_index in range(50)
    ]


def test_ab_jobs_write_replicates_and_histograms(spark, realistic_tables, tmp_path):
    feed = dataset.feed(spark, realistic_tables)
    result = experiments.run_ab_test(
        spark, feed, str(tmp_path), EXPERIMENT_WEEK, (1, 2)
    ).first()
    user_count = result.control_users + result.test_users
    mean_diff = read_output(spark, tmp_path, "bootstrap").agg(F.avg("diff")).first()[0]
    assert mean_diff == pytest.approx(result.control_ctr - result.test_ctr, abs=0.003)
    assert rows(
        read_output(spark, tmp_path, "bootstrap_histogram").groupBy().sum("count")
    ) == [(2_000,)]
    metric_totals = dict(
        rows(
            read_output(spark, tmp_path, "ctr_histograms")
            .groupBy("metric")
            .sum("users")
        )
    )
    assert metric_totals["ctr"] <= metric_totals["smoothed_ctr"] == user_count
    replicates, units = (
        read_output(spark, tmp_path, name).toPandas() for name in ("bootstrap", "units")
    )
    bucket_ids = units.user_id.map(
        lambda user: xxhash.xxh64_intdigest(user.to_bytes(8, "little")) % 50
    )
    bucket_ctrs = (
        units.groupby(["exp_group", bucket_ids])[["likes", "views"]]
        .sum()
        .query("views > 0")
        .eval("likes / views")
    )
    methods = {
        "bootstrap": {1: replicates.control_ctr, 2: replicates.test_ctr},
        "bucket": {1: bucket_ctrs[1], 2: bucket_ctrs[2]},
    }
    expected = [
        (1, method, *row)
        for method, groups in methods.items()
        for row in reference_histogram(groups)
    ]
    assert rows(read_output(spark, tmp_path, "arm_histograms")) == expected

    experiments.run_linearized_test(
        spark, feed, str(tmp_path), EXPERIMENT_WEEK, [(1, 2)]
    )
    linearized_totals = dict(
        rows(read_output(spark, tmp_path, "histograms").groupBy("metric").sum("users"))
    )
    assert linearized_totals == {
        "ctr": metric_totals["ctr"],
        "linear_likes": user_count,
    }


def test_power_and_campaign_jobs_write_detail_tables(spark, realistic_tables, tmp_path):
    feed = dataset.feed(spark, realistic_tables)
    run_power_study(spark, feed, str(tmp_path), BASELINE_WEEK)
    for name in ("views_distribution", "ctr_distribution"):
        assert read_output(spark, tmp_path, name).agg(F.sum("p")).first()[
            0
        ] == pytest.approx(1)

    effects = run_campaign_impact(
        spark, feed, str(tmp_path), dataset.BEFORE_FLASHMOB, dataset.FLASHMOB
    )
    last_day = read_output(spark, tmp_path, "daily_effects").where(
        F.col("event_date") == F.lit(dataset.FLASHMOB.end)
    )
    totals = {
        metric: 7 * effect for metric, effect in rows(effects, "metric", "abs_effect")
    }
    assert dict(rows(last_day, "metric", "cumulative_effect")) == pytest.approx(totals)
    assert read_output(spark, tmp_path, "lasting_effect").dropna().count() == 5 * 21


def test_job_outputs_match_standard_queries(spark, small_tables, tmp_path):
    feed, messages = dataset.read_logs(spark, small_tables)
    campaigns = dataset.campaigns(spark, small_tables)
    output_dir = str(tmp_path)
    ingest.check_logs(spark, feed, messages, output_dir)
    dashboards.refresh_dashboards(
        spark, RUN_DATE, feed, messages, campaigns, output_dir
    )
    dashboards.explain_drop(spark, day("05-07"), feed, output_dir)
    experiments.run_scorecards(
        spark, feed, dataset.experiment_table(spark, small_tables), output_dir
    )
    expected = {
        "checks": reporting_sql.LOG_CHECKS_SQL,
        "kpis": engagement_sql.FEED_KPIS_BY_SLICE,
        "product_overlap": engagement_sql.PRODUCT_OVERLAP,
        "audience": dashboards_sql.AUDIENCE_PROFILE,
        "intraday": dashboards_sql.INTRADAY_COMPARISON,
        "top_posts": dashboards_sql.TOP_POSTS,
        "retention": dashboards_sql.RETENTION_BY_SOURCE,
        "audience_flows": dashboards_sql.WEEKLY_AUDIENCE_FLOWS,
        "drill_down": dashboards_sql.DRILL_DOWN,
        "campaign_cohorts": campaigns_sql.COHORT_ACTIVITY,
        "groups": experiments_sql.GROUP_SUMMARY_SQL,
        "histograms": experiments_sql.HISTOGRAMS_SQL,
        "verdicts": experiments_sql.CTR_TEST_COMPARISON,
    }
    for name, sql in expected.items():
        assert_matches_sql(read_output(spark, output_dir, name), sql, small_tables)

    slice_count = (
        read_output(spark, output_dir, "kpis")
        .select("dimension", "dimension_value")
        .distinct()
        .count()
    )
    assert (
        run_slice_forecast(spark, feed, campaigns, output_dir, dataset.HISTORY, 7)
        .dropna()
        .count()
        == slice_count * 4 * 7
    )
