"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens.operators.frames import create_local_df
from feedlens.operators.monitoring import ALERT_COLUMNS
from feedlens.plans.ingest import LineLoader, load_feed_lines
from feedlens.queries import engagement_sql, experiments_sql, reporting_sql, streams_sql
from feedlens.queries.dataset import table_path
from feedlens.sources import schemas
from feedlens.sources.outbox import Outbox
from feedlens.sources.tables import PartitionedTable, Table
from feedlens.streaming import closing, incremental, jobs
from feedlens.streaming.incremental import TriggerConfig
from tests import awkward
from tests.support import (
    TABLE_SCHEMAS,
    make_feed_action,
    assert_matches_sql,
    utc_time,
    day,
    make_feed_df,
    message,
    rows,
    stopped_at,
    list_data_files,
    write_parquet_atomically,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class StreamWorkspace:
    """Input, output and state directories for one streaming query, with helpers to add input files."""

    def __init__(self, root):
        self.root = root
        self.feed = f"{root}/feed_actions"
        self.messages = f"{root}/message_actions"
        self.table = f"{root}/table"
        self.outbox = f"{root}/outbox"
        self.state = f"{root}/state"
        for name in TABLE_SCHEMAS:
            (root / name).mkdir()

    def arrive(self, **tables):
        for name, records in tables.items():
            input_dir = self.root / name
            write_parquet_atomically(
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
                records,
                TABLE_SCHEMAS[name],
            )

    def run_in_pieces(self, start_query, fragile=(PartitionedTable, "replace")):
        """Stream the edge-case tables in three interleaved chunks, with one injected failure and two restarts."""
        chunks = [
            {name: records[n::3] for name, records in awkward.awkward_tables().items()}
            for n in range(3)
        ]
        self.arrive(**chunks[0])
        start_query().awaitTermination()
        self.arrive(**chunks[1])
        with stopped_at(*fragile):
            start_query().awaitTermination()
        self.arrive(**chunks[2])
        start_query().awaitTermination()


@pytest.fixture
def site(tmp_path, monkeypatch):
    monkeypatch.setattr(incremental, "RECENT_BATCHES", 2)
    return StreamWorkspace(tmp_path)


def test_daily_kpis_match_batch_and_rewrite_only_affected_partitions(
    spark, site, awkward_tables
):
    site.run_in_pieces(
        lambda: jobs.stream_daily_kpis(
            spark, site.feed, site.table, site.state, ONE_FILE_PER_BATCH
        )
    )
    assert_matches_sql(
        Table(spark, site.table, jobs.DAILY_KPIS_SCHEMA).read(),
        streams_sql.DAILY_KPIS_SQL,
        awkward_tables,
    )

    files_before = list_data_files(site.table)
    site.arrive(feed_actions=[make_feed_action(1, "03-05 10:00")])
    jobs.stream_daily_kpis(spark, site.feed, site.table, site.state).awaitTermination()
    assert {
        name.split("/")[0] for name in list_data_files(site.table) - files_before
    } == {"event_date=2024-03-05"}


def test_both_products_dau_matches_batch(spark, site, awkward_tables):
    site.run_in_pieces(
        lambda: jobs.stream_both_dau(
            spark, site.feed, site.messages, site.table, site.state
        )
    )
    assert_matches_sql(
        Table(spark, site.table, jobs.BOTH_DAU_SCHEMA).read(),
        engagement_sql.BOTH_PRODUCTS_DAU,
        awkward_tables,
    )


def test_experiment_scorecard_matches_batch(spark, site, awkward_tables):
    experiments_path = table_path(awkward_tables, "experiments")
    site.run_in_pieces(
        lambda: jobs.stream_experiment_scorecard(
            spark, site.feed, experiments_path, site.table, site.state
        )
    )
    assert_matches_sql(
        Table(spark, site.table, jobs.SCORECARD_SCHEMA).read(),
        experiments_sql.CTR_SCORECARD_SQL,
        awkward_tables,
    )


def test_window_history_and_alerts_match_batch(spark, site, awkward_tables):
    paths = site.feed, site.messages, site.table, site.outbox, site.state
    site.run_in_pieces(
        lambda: jobs.stream_alerts(spark, *paths, pace=ONE_FILE_PER_BATCH)
    )
    history_df = (
        Table(spark, site.table, jobs.WINDOW_HISTORY_SCHEMA)
        .read()
        .drop("shown_value", "event_date")
    )
    assert_matches_sql(history_df, streams_sql.WINDOW_HISTORY_SQL, awkward_tables)
    active_alerts_df = (
        Outbox(spark, site.outbox)
        .read(jobs.LIVE_ALERTS, jobs.ALERTS_SCHEMA)
        .select(*ALERT_COLUMNS)
    )
    assert_matches_sql(active_alerts_df, streams_sql.ACTIVE_ALERTS_SQL, awkward_tables)


@pytest.mark.parametrize(
    ("start", "log", "lines", "sql"),
    [
        (
            jobs.stream_feed_lines,
            schemas.FEED_SCHEMA,
            "feed_lines",
            reporting_sql.PARSED_FEED_LINES_SQL,
        ),
        (
            jobs.stream_message_lines,
            schemas.MESSAGES_SCHEMA,
            "message_lines",
            streams_sql.PARSED_MESSAGE_LINES_SQL,
        ),
    ],
    ids=["feed", "messages"],
)
def test_line_ingestion_matches_batch(
    spark, site, awkward_tables, start, log, lines, sql
):
    quarantine_path = f"{site.root}/quarantine"
    site.run_in_pieces(
        lambda: start(
            spark, f"{site.root}/{lines}", site.table, quarantine_path, site.state
        ),
        fragile=(Table, "append"),
    )
    assert_matches_sql(
        LineLoader.open(spark, log, site.table, quarantine_path).outcomes(),
        sql,
        awkward_tables,
    )


def test_duplicate_file_is_loaded_once(spark, site):
    raw_lines = ["1\t2\t2024-05-20 01:02:03\tiOS\tads\t1\t30", ""]
    for _ in range(2):
        site.arrive(
            message_lines=[
                {"line_id": n, "file_name": "a.tsv", "raw_line": line}
                for n, line in enumerate(raw_lines)
            ]
        )
    output_paths = site.table, f"{site.root}/quarantine"
    jobs.stream_message_lines(
        spark, f"{site.root}/message_lines", *output_paths, site.state
    ).awaitTermination()
    outcomes_df = LineLoader.open(
        spark, schemas.MESSAGES_SCHEMA, *output_paths
    ).outcomes()
    assert rows(outcomes_df, "line_id", "status") == [(0, "loaded"), (1, "empty")]


def test_late_events_trigger_update_and_retract_alert(spark, site):
    def ingest_and_get_alerts(event_time, view_count):
        site.arrive(feed_actions=[make_feed_action(1, event_time)] * view_count)
        jobs.stream_alerts(
            spark, site.feed, site.messages, site.table, site.outbox, site.state
        ).awaitTermination()
        active_alerts_df = Outbox(spark, site.outbox).read(
            jobs.LIVE_ALERTS, jobs.ALERTS_SCHEMA
        )
        return rows(active_alerts_df, "message_id", "current_value", "past_value")

    alert_id = f"live_alerts/{int(utc_time('05-19 10:00').timestamp())}/iOS/views"
    assert (
        ingest_and_get_alerts("05-19 10:00", 5)
        == ingest_and_get_alerts("05-19 10:01", 5)
        == []
    )
    assert ingest_and_get_alerts("05-18 10:07", 1) == [(alert_id, 10, 1)]
    assert ingest_and_get_alerts("05-18 10:07", 1) == [(alert_id, 10, 2)]
    assert ingest_and_get_alerts("05-18 10:07", 3) == []


def test_stream_handles_extreme_timestamps(spark, site):
    event_times = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(1970, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, tzinfo=UTC),
    ]
    site.arrive(
        feed_actions=[make_feed_action(1, event_time) for event_time in event_times]
    )
    paths = site.feed, site.messages, site.table, site.outbox, site.state
    jobs.stream_alerts(spark, *paths).awaitTermination()
    history_df = Table(spark, site.table, jobs.WINDOW_HISTORY_SCHEMA).read()
    assert rows(history_df.select("window_start").distinct()) == list(zip(event_times))


def test_running_stream_discovers_new_files_and_partitions(spark, site):
    query = jobs.stream_both_dau(
        spark,
        site.feed,
        site.messages,
        site.table,
        site.state,
        TriggerConfig("100 milliseconds"),
    )
    try:
        site.arrive(message_actions=[message(1, None, "05-19 23:00")])
        query.processAllAvailable()
        line = "1\t2\tview\t2024-05-19 01:00:00\tiOS\tads\tVelmora\t0\t1\t30"
        load_feed_lines(
            spark,
            create_local_df(spark, [(1, "a.tsv", line)], schemas.LINES_SCHEMA),
            site.feed,
            site.outbox,
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(Table(spark, site.table, jobs.BOTH_DAU_SCHEMA).read()) == [
        (day("05-19"), 1)
    ]


def test_replaying_fully_written_batch_is_idempotent(spark, site):
    table = PartitionedTable(spark, site.table, jobs.DAILY_KPIS_SCHEMA)
    for batch_id in (0, 0, 1, 1, 2):
        batch_df = make_feed_df(
            spark,
            [
                make_feed_action(1, "05-01 10:00"),
                make_feed_action(10 + batch_id, "05-01 10:00"),
            ],
        )
        jobs.build_daily_aggregate(table).absorb(site.state, batch_df, batch_id)
    assert rows(table.read(), "dau", "views") == [(4, 6)]


def test_late_event_does_not_shuffle_or_rewrite_other_users_rows(
    spark, site, monkeypatch
):
    monkeypatch.setattr(incremental, "RECENT_BATCHES", 16)

    def ingest_and_measure_io(events):
        """Ingest the events and return the maximum rows shuffled by any stage and the total rows written."""
        site.arrive(feed_actions=events)
        files_before = list_data_files(site.root)
        query = jobs.stream_monitor_windows(
            spark, site.feed, site.messages, site.table, site.state
        )
        query.awaitTermination()
        tracker = spark.sparkContext.statusTracker()
        status_store = spark._jsc.sc().statusStore()
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        stage_ids = set()
        for job_id in tracker.getJobIdsForGroup(query.runId):
            # A full status store evicts skipped stages first. They shuffle no rows, but every executed stage must be present.
            stage_infos = [
                tracker.getStageInfo(stage_id)
                for stage_id in tracker.getJobInfo(job_id).stageIds
            ]
            executed_stage_ids = {
                stage.stageId
                for stage in stage_infos
                if stage and stage.numCompletedTasks
            }
            assert (
                len(executed_stage_ids) >= status_store.job(job_id).numCompletedStages()
            )
            stage_ids |= executed_stage_ids
        rows_written = [
            pq.read_metadata(site.root / name).num_rows
            for name in list_data_files(site.root) - files_before
        ]
        return max(
            status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
            for stage_id in stage_ids
        ), sum(rows_written)

    assert (
        min(
            ingest_and_measure_io(
                [
                    make_feed_action(user_id, f"05-01 10:0{user_id % 2}")
                    for user_id in range(5_000)
                ]
            )
        )
        >= 5_000
    )
    assert (
        max(
            ingest_and_measure_io(
                [make_feed_action(7, "05-01 10:00", loaded_at=utc_time("05-05 10:00"))]
            )
        )
        < 20
    )
    feed_users_df = (
        Table(spark, site.table, jobs.WINDOW_HISTORY_SCHEMA)
        .read()
        .filter("metric = 'feed_users'")
    )
    assert rows(feed_users_df, "window_value") == [(5_001,)]


def test_state_directory_count_stays_bounded(spark, site, monkeypatch):
    monkeypatch.setattr(incremental, "RECENT_BATCHES", 8)
    for batch_index in range(40):
        site.arrive(feed_actions=[make_feed_action(batch_index % 25, "05-01 10:00")])
    jobs.stream_daily_kpis(
        spark, site.feed, site.table, site.state, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert rows(
        Table(spark, site.table, jobs.DAILY_KPIS_SCHEMA).read(), "dau", "views"
    ) == [(25, 40)]
    assert len({Path(name).parent for name in list_data_files(site.state)}) == 8 + 1 + 2


def test_days_close_once_despite_clock_skew_without_losing_rows(spark, site):
    def ingest_and_get_closed_days(*events):
        site.arrive(feed_actions=events)
        closing.stream_closed_days(
            spark, site.feed, site.table, site.outbox, site.state, 120
        ).awaitTermination()
        return rows(
            Table(spark, site.outbox, jobs.DAILY_KPIS_SCHEMA).read(),
            "event_date",
            "dau",
            "views",
        )

    future_event = make_feed_action(
        9, datetime(2030, 1, 1, tzinfo=UTC), loaded_at=utc_time("05-19 01:00")
    )
    assert (
        ingest_and_get_closed_days(
            make_feed_action(1, "05-18 10:00"),
            make_feed_action(1, "05-19 01:00"),
            future_event,
        )
        == []
    )
    assert ingest_and_get_closed_days(
        make_feed_action(1, "05-18 23:30"),
        make_feed_action(2, "05-18 23:45"),
        make_feed_action(1, "05-19 03:00"),
    ) == [(day("05-18"), 2, 3)]
    assert ingest_and_get_closed_days(
        make_feed_action(3, "05-18 12:00"), make_feed_action(1, "05-20 02:00")
    ) == [(day("05-18"), 2, 3), (day("05-19"), 1, 2)]
    daily_views = rows(
        Table(spark, site.table, jobs.DAILY_KPIS_SCHEMA).read(), "event_date", "views"
    )
    assert [views for _, views in daily_views] == [4, 2, 1, 1]
