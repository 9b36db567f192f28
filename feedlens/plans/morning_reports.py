"""Morning report jobs: yesterday's digest, the past week's charts and the per-user export."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.concurrency import run_concurrently
from feedlens.functions.dates import utc_midnight
from feedlens.lineage import materialize
from feedlens.operators import reports
from feedlens.operators.activity import user_export
from feedlens.operators.filters import (
    filter_by_load_time,
    filter_date_range,
    exclude_dates,
    filter_period,
)
from feedlens.operators.frames import create_local_df, union_by_name
from feedlens.operators.kpis import (
    app_events,
    app_kpis,
    feed_kpis,
    union_product_events,
)
from feedlens.periods import DAY, Period, as_utc
from feedlens.sources.exports import export_csv, read_export
from feedlens.sources.logs import Source, read_feed, read_messages
from feedlens.sources.outbox import Outbox
from feedlens.sources.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, build_schema

# The reporting window is eight days, so yesterday can be compared with the same weekday a week earlier.
WEEK_DAYS = 8

FEED_DIGEST = "feed_digest"
FEED_TREND = "feed_trend"
APP_DIGEST = "app_digest"
APP_WEEK = "app_week"

REPORT_ITEM_SCHEMA = build_schema(
    position=INT,
    item=TEXT,
    first_date=DATE,
    last_date=DATE,
    message=TEXT,
    location=TEXT,
    records=BIGINT,
)

APP_DIGEST_SCHEMA = build_schema(
    event_date=DATE,
    run_date=DATE,
    date_label=TEXT,
    both_dau=BIGINT,
    messages=BIGINT,
    feed_dau=BIGINT,
    views=BIGINT,
    likes=BIGINT,
    ctr=DOUBLE,
    message=TEXT,
)


def _filter_last_day(df: DataFrame, week: Period) -> DataFrame:
    return df.filter(F.col("event_date") == F.lit(week.end))


def _post_app_digests(outbox: Outbox, digests: DataFrame, run_date: date) -> None:
    outbox.post(
        APP_DIGEST, digests.withColumn("run_date", F.lit(run_date)), "event_date"
    )


def send_feed_report(
    spark: SparkSession, run_date: date, feed: Source, outbox: str
) -> DataFrame:
    """Write yesterday's feed digest, the weekly heading and four charts to the outbox.

    Returns the ``digest`` and ``trend`` sections. Dates with no feed events are omitted from both.
    """
    week = Period.before(run_date, WEEK_DAYS)
    outbox_store = Outbox(spark, outbox)
    daily_kpis = materialize(feed_kpis(filter_period(read_feed(spark, feed), week)))
    digest = reports.build_feed_digests(_filter_last_day(daily_kpis, week))
    heading = reports.format_trend_heading(week)
    trend_message = create_local_df(
        spark, [(week.end, heading)], "event_date date, message string"
    )
    # Write the charts first so that a message is never sent before its attachment exists.
    outbox_store.attach(
        FEED_TREND, str(week.end), reports.chart_data(daily_kpis, reports.FEED_CHARTS)
    )
    outbox_store.post(FEED_TREND, trend_message, "event_date")
    outbox_store.post(FEED_DIGEST, digest, "event_date")
    return union_by_name(
        digest.withColumn("section", F.lit("digest")),
        daily_kpis.withColumns({"section": F.lit("trend"), "message": F.lit(heading)}),
    ).select("section", *daily_kpis.columns, "message")


def _build_user_export(feed: DataFrame, messages: DataFrame, week: Period) -> DataFrame:
    return materialize(
        user_export(filter_period(feed, week), filter_period(messages, week))
    )


def _export_user_csv(user_activity: DataFrame, folder: str, week: Period) -> str:
    return export_csv(
        user_activity, folder, "user info", week, order=["event_date", "user_id"]
    )


def export_users(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    export_folder: str,
) -> DataFrame:
    """Write the past week's activity per user and day as CSV, and return the exported rows."""
    week = Period.before(run_date, WEEK_DAYS)
    user_activity = _build_user_export(
        read_feed(spark, feed), read_messages(spark, messages), week
    )
    _export_user_csv(user_activity, export_folder, week)
    return user_activity


def _read_weekly_items(outbox: Outbox, week: Period) -> DataFrame:
    return outbox.read(APP_WEEK, REPORT_ITEM_SCHEMA).filter(
        F.col("last_date") == F.lit(week.end)
    )


def _publish_weekly_report(
    outbox: Outbox,
    week: Period,
    charts: DataFrame,
    user_activity: DataFrame,
    export_folder: str,
) -> None:
    """Write the charts and CSV export first, then post them to the outbox with row counts read back from storage."""
    spark = outbox.spark
    chart_folder = outbox.attachment(APP_WEEK, str(week.end))

    def write_charts() -> dict[str, int]:
        outbox.attach(APP_WEEK, str(week.end), charts, "section")
        return dict(
            spark.read.schema(charts.schema)
            .parquet(chart_folder)
            .groupBy("section")
            .count()
            .collect()
        )

    def write_export() -> tuple[str, int]:
        path = _export_user_csv(user_activity, export_folder, week)
        return path, read_export(spark, path, user_activity.schema).count()

    chart_row_counts, (export_path, export_row_count) = run_concurrently(
        spark, write_charts, write_export
    )
    titles = reports.APP_CHART_TITLES
    items = [
        ("heading", "App metrics", None, None),
        *[
            (chart, title, f"{chart_folder}/section={chart}", chart_row_counts[chart])
            for chart, title in titles.items()
        ],
        (
            "file",
            f"{export_path.rpartition('/')[2]}: activity per user",
            export_path,
            export_row_count,
        ),
    ]
    outbox_rows = [
        (
            position,
            item,
            week.start,
            week.end,
            reports.format_trend_heading(week, title),
            *attachment_fields,
        )
        for position, (item, title, *attachment_fields) in enumerate(items, 2)
    ]
    outbox.post(
        APP_WEEK,
        create_local_df(spark, outbox_rows, REPORT_ITEM_SCHEMA).coalesce(1),
        "last_date",
        "item",
    )


def send_app_report(
    spark: SparkSession,
    run_date: date,
    feed: Source,
    messages: Source,
    outbox: str,
    export_folder: str,
) -> DataFrame:
    """Write yesterday's digest for both products, the weekly heading, six charts and the export to the outbox.

    Items that have already been posted are never rewritten. Returns the digest metrics and all chart data
    as ``section``, ``series`` and ``value``.
    """
    week = Period.before(run_date, WEEK_DAYS)
    outbox_store = Outbox(spark, outbox)
    messages_df = read_messages(spark, messages)
    user_activity = _build_user_export(read_feed(spark, feed), messages_df, week)
    # The export has all the feed data the report needs, so reuse it to avoid a second scan of the feed.
    feed_activity = user_activity.withColumn("time", utc_midnight("event_date"))
    daily_kpis = materialize(
        reports.fill_missing_dates(
            app_kpis(
                union_product_events(feed_activity, filter_period(messages_df, week))
            ),
            week,
        )
    )
    digest = reports.build_app_digests(_filter_last_day(daily_kpis, week))
    charts = reports.chart_data(daily_kpis, reports.APP_CHARTS)
    _post_app_digests(outbox_store, digest, run_date)
    if _read_weekly_items(outbox_store, week).isEmpty():
        _publish_weekly_report(outbox_store, week, charts, user_activity, export_folder)
    digest_series = {
        "digest": {name: name for name in reports.APP_DIGEST_METRICS.values()}
    }
    return reports.chart_data(digest, digest_series).unionByName(charts)


def read_app_report(spark: SparkSession, run_date: date, outbox: str) -> DataFrame:
    """Read the app report for ``run_date`` from the outbox, with one row per item in send order."""
    week = Period.before(run_date, WEEK_DAYS)
    outbox_store = Outbox(spark, outbox)
    digest = _filter_last_day(
        outbox_store.read(APP_DIGEST, APP_DIGEST_SCHEMA), week
    ).withColumns(
        {
            "position": F.lit(1),
            "item": F.lit("digest"),
            **dict.fromkeys(["first_date", "last_date"], F.lit(week.end)),
        }
    )
    return (
        union_by_name(digest, _read_weekly_items(outbox_store, week))
        .select(*REPORT_ITEM_SCHEMA.names)
        .orderBy("position")
    )


def catch_up_digests(
    spark: SparkSession, run_at: datetime, feed: Source, messages: Source, outbox: str
) -> DataFrame:
    """Backfill app digests for past dates missing from the outbox, and return all app digests.

    Only rows loaded by ``run_at`` are included. Dates that already have a digest are not read.
    """
    run_date = as_utc(run_at).date()
    outbox_store = Outbox(spark, outbox)
    logs = read_feed(spark, feed), read_messages(spark, messages)
    posted_dates = [
        row.event_date
        for row in outbox_store.read(
            APP_DIGEST, build_schema(event_date=DATE)
        ).collect()
    ]
    pending_logs = [
        exclude_dates(
            filter_date_range(
                filter_by_load_time(log, before=run_at), end=run_date - DAY
            ),
            posted_dates,
        )
        for log in logs
    ]
    _post_app_digests(
        outbox_store,
        reports.build_app_digests(app_kpis(app_events(*pending_logs))),
        run_date,
    )
    return outbox_store.read(APP_DIGEST, APP_DIGEST_SCHEMA)
