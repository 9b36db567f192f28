import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from feedlens import lineage
from feedlens.operators.frames import create_local_df
from feedlens.periods import Period
from feedlens.sources import files, logs, schemas
from feedlens.sources.database import create_embedded_database
from feedlens.sources.exports import export_csv
from feedlens.sources.outbox import Outbox
from feedlens.sources.schemas import BIGINT, DATE, SchemaError, build_schema
from feedlens.sources.snapshots import SnapshotTable
from feedlens.sources.tables import open_partitioned_table
from tests.support import (
    make_feed_action,
    utc_time,
    day,
    make_feed_df,
    rows,
    settings,
    list_data_files,
)

DAILY_SCHEMA = build_schema(event_date=DATE, views=BIGINT)
FIRST = day("05-01")
SECOND = day("05-02")
THIRD = day("05-03")


def make_daily_df(spark, *records):
    return create_local_df(spark, records, DAILY_SCHEMA)


def inject_failure(df):
    return df.withColumn(
        "views",
        F.when(F.col("views") > 0, F.raise_error("lost")).otherwise(0).cast("long"),
    )


@pytest.fixture
def feed(spark):
    return make_feed_df(
        spark,
        [
            make_feed_action(1, "05-01 23:30", country='a,"b"\nc'),
            make_feed_action(2, "05-02 00:00", None, age=None),
        ],
    )


@pytest.mark.parametrize("kind", ["orc", "json", "csv"])
def test_read_feed_returns_same_rows_for_each_format(spark, feed, tmp_path, kind):
    feed.write.options(header=True, escape='"').save(f"{tmp_path}/log", kind)
    assert rows(logs.read_feed(spark, f"{kind}:{tmp_path}/log")) == rows(feed)


def test_read_feed_from_catalog_table(spark, feed):
    feed.write.saveAsTable("catalog_feed")
    assert rows(logs.read_feed(spark, "table:catalog_feed")) == rows(feed)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, feed, tmp_path):
    feed.drop("os").withColumn("time", F.col("time").cast("string")).write.parquet(
        f"{tmp_path}/log"
    )
    expected_error = (
        "feed log at .*: column time is string, not timestamp; column os is missing"
    )
    with pytest.raises(SchemaError, match=expected_error):
        logs.read_feed(spark, f"{tmp_path}/log")
    with pytest.raises(SchemaError, match=expected_error):
        logs.read_stream(spark, f"{tmp_path}/log", schemas.FEED_SCHEMA, "feed log")


def test_read_feed_casts_int_and_timestamp_ntz_columns(spark, feed):
    ntz_time = F.expr("timestamp_ntz'2024-05-01 23:30:00'")
    input_df = feed.limit(1).withColumns(
        {"user_id": F.col("user_id").cast("int"), "time": ntz_time}
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        converted_df = logs.read_feed(spark, input_df)
        assert converted_df.dtypes == feed.dtypes
        assert rows(converted_df, "user_id", "time") == [(1, utc_time("05-01 23:30"))]


@pytest.mark.parametrize("target", ["{}/report", "table:daily_views"])
def test_replace_overwrites_or_clears_only_listed_partitions(spark, tmp_path, target):
    table = open_partitioned_table(spark, target.format(tmp_path), DAILY_SCHEMA)
    assert rows(table.read()) == []
    table.replace(make_daily_df(spark, (FIRST, 1), (SECOND, 2)), [FIRST, SECOND])
    table.append(make_daily_df(spark, (THIRD, 3)))
    table.replace(make_daily_df(spark, (SECOND, 20)), [SECOND, THIRD])
    assert rows(table.read()) == [(FIRST, 1), (SECOND, 20)]
    assert rows(table.read_partitions([SECOND, day("06-01")])) == [(SECOND, 20)]
    table.mark_finished([FIRST])
    assert table.unfinished([FIRST, day("06-01")]) == [day("06-01")]


def test_glob_paths_handles_special_characters_in_directory_name(spark, tmp_path):
    directory = f"{tmp_path}/a, b [1]"
    assert files.glob_paths(spark, directory, "*") == []
    for name in ("one", "two"):
        files.touch(spark, f"{directory}/{name}")
    assert sorted(files.glob_paths(spark, directory, "*")) == [
        f"file:{directory}/one",
        f"file:{directory}/two",
    ]


def test_failed_replace_leaves_partition_unchanged(spark, tmp_path):
    table = open_partitioned_table(spark, f"{tmp_path}/report", DAILY_SCHEMA)
    table.replace(make_daily_df(spark, (FIRST, 1)), [FIRST])
    with pytest.raises(Exception, match="lost"):
        table.replace(inject_failure(table.read()), [FIRST])
    assert rows(table.read()) == [(FIRST, 1)]


def test_snapshot_is_visible_only_after_successful_commit(spark, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/totals", DAILY_SCHEMA)
    assert (table.positions(), rows(table.read())) == ([], [])
    table.commit(make_daily_df(spark, (FIRST, 1)), [10, -1])
    for position in (20, 30):
        table.commit(
            table.read().withColumn("views", F.col("views") + 1), [position, -1]
        )
    with pytest.raises(Exception, match="lost"):
        table.commit(inject_failure(table.read()), [40, 5])
    assert (table.positions(), rows(table.read())) == ([30, -1], [(FIRST, 3)])


def test_outbox_keeps_first_version_of_each_message(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    schema = "event_date date, message string"
    outbox.post("news", create_local_df(spark, [(FIRST, "one")], schema), "event_date")
    outbox.post(
        "news",
        create_local_df(spark, [(FIRST, "changed"), (SECOND, "two")], schema),
        "event_date",
    )
    assert rows(outbox.read("news")) == [
        ("news/2024-05-01", "one"),
        ("news/2024-05-02", "two"),
    ]
    files_before = list_data_files(tmp_path)
    outbox.post("news", create_local_df(spark, [(SECOND, "two")], schema), "event_date")
    assert list_data_files(tmp_path) == files_before


def test_csv_export_preserves_text_and_sorts_rows(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        "#x",
        "雲",
        "",
        None,
    ]
    df = create_local_df(spark, reversed(list(enumerate(texts))), "n int, text string")
    path = Path(
        export_csv(
            df.repartition(4), str(tmp_path), "user info", Period(FIRST, THIRD), ["n"]
        )
    )
    assert path.name == "user_info_01_May_2024-03_May_2024"
    exported_rows = []
    for part_file in sorted(path.glob("part-*")):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file)
        assert header == ["n", "text"]
        exported_rows += records
    assert exported_rows == [[str(n), text or ""] for n, text in enumerate(texts)]


def test_database_load_replaces_rows_by_date_and_drops_staging_table(spark):
    database = create_embedded_database(spark)
    database.replace_rows(make_daily_df(spark, (FIRST, 1), (SECOND, None)), "views")
    for _ in range(2):
        database.replace_rows(make_daily_df(spark, (SECOND, 2), (THIRD, None)), "views")
    stored_df = database.read_query(
        spark, "SELECT * FROM {db}.views", split=("event_date", SECOND, THIRD)
    )
    assert stored_df.dtypes == [("event_date", "date"), ("views", "bigint")]
    assert rows(stored_df) == [(FIRST, 1), (SECOND, 2), (THIRD, None)]
    assert rows(
        database.read_query(
            spark, "SELECT tablename FROM sys.systables WHERE tabletype = 'T'"
        )
    ) == [("VIEWS",)]


def test_failed_database_load_leaves_table_unchanged(spark):
    database = create_embedded_database(spark)
    database.replace_rows(
        make_daily_df(spark, (FIRST, 1)).withColumn(
            "views", F.col("views").cast("int")
        ),
        "views",
    )
    with pytest.raises(Py4JJavaError, match="outside the range"):
        database.replace_rows(make_daily_df(spark, (FIRST, 2**40)), "views")
    assert rows(database.read_query(spark, "SELECT * FROM {db}.views")) == [(FIRST, 1)]


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (lineage.new_scratch_dir(spark, "work") for _ in range(2))
    assert first_dir != second_dir
    assert first_dir.startswith(
        spark.conf.get(lineage.CHECKPOINT_DIR_KEY, None)
        or lineage.get_shared_dir(spark)
    )


def test_cluster_requires_checkpoint_dir_and_rejects_embedded_database():
    spark_context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    cluster_session = SimpleNamespace(sparkContext=spark_context, conf={})
    with pytest.raises(RuntimeError, match=lineage.CHECKPOINT_DIR_KEY):
        lineage.get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="only to the process"):
        create_embedded_database(cluster_session)
