"""Physical plan tests covering scan pruning, scan counts and data skew."""

import re
from datetime import timedelta
from functools import partial
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from feedlens.functions.dates import event_date
from feedlens.lineage import materialize
from feedlens.operators import (
    activity,
    joins,
    kpis,
    ranking,
    resampling,
    sampling,
    series,
)
from feedlens.operators.filters import recent_window, filter_previous_day
from feedlens.operators.frames import create_local_df
from feedlens.operators.presence import unpack_presence
from feedlens.periods import Period
from feedlens.plans import experiments as jobs
from feedlens.queries import streams
from feedlens.queries.catalog import standard_queries
from feedlens.queries.dataset import RUN_DATE, read_logs, feed, table_path
from tests.support import (
    make_feed_action,
    utc_time,
    day,
    make_feed_df,
    message,
    make_messages_df,
    rows,
    settings,
    make_units_df,
)

BATCH_QUERIES = {
    name: query
    for name, query in standard_queries().items()
    if query.__module__ != streams.__name__
}

# Queries that scan the feed more than once, each time for different dates or columns.
FEED_SCAN_COUNTS = {
    "top_posts_weekly": 2,
    "flashmob_winners": 2,
    "impact_daily_effects": 2,
    "impact_by_slice": 2,
}


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan, omitting the AQE "Initial Plan" sections."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    plan_lines, skip_depth = [], None
    for line in re.split(r"\n(?=[ :+])", execution.executedPlan().toString()):
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and skip_depth is None:
            skip_depth = depth
        elif skip_depth is None or depth < skip_depth:
            skip_depth = None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture(scope="module")
def all_plans(spark, realistic_tables):
    """Yield a function that captures the physical plans of a query's result, checkpoints, collects and writes."""
    plans_by_session = {}

    def patch_action(cls, method_name, get_df=lambda df: df):
        original = getattr(cls, method_name)

        def record_plan(self, *args, **kwargs):
            if (plans := plans_by_session.get(get_df(self).sparkSession)) is not None:
                plans.append(get_final_plan(get_df(self)))
            return original(self, *args, **kwargs)

        return mock.patch.object(cls, method_name, record_plan)

    def capture_plans(query_name, data_dir=realistic_tables):
        session = spark.newSession()
        session.conf.set("spark.sql.maxMetadataStringLength", "1000")
        plans = plans_by_session[session] = []
        plans.append(get_final_plan(BATCH_QUERIES[query_name](session, data_dir)))
        return "\n".join(plans)

    with (
        patch_action(DataFrame, "checkpoint"),
        patch_action(DataFrame, "collect"),
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(DataFrameWriter, "jdbc", lambda writer: writer._df),
    ):
        yield capture_plans


def test_scan_uses_predicate_pushdown_and_column_pruning(all_plans):
    plan = all_plans("weekly_feed_kpis")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,", plan
    )
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp>" in plan


@pytest.fixture(scope="module")
def dated_tables(spark, realistic_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dated")
    for name, log_df in zip(
        ("feed_actions", "message_actions"), read_logs(spark, realistic_tables)
    ):
        recent_df = log_df.withColumn("event_date", event_date()).filter(
            "event_date > '2024-05-16'"
        )
        recent_df.write.partitionBy("event_date").parquet(table_path(data_dir, name))
    return str(data_dir)


def test_date_filters_use_partition_pruning(spark, dated_tables):
    feed_df = feed(spark, dated_tables)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(kpis.feed_kpis(filter_previous_day(feed_df, RUN_DATE)))
        assert re.search(
            r"PartitionFilters: [^\]]*>= 2024-05-19[^\]]*<= 2024-05-19", plan
        )
        for until, expected_filter in [
            ("05-19 09:00", "IN (2024-05-18,2024-05-19)"),
            ("05-19 00:00", "= 2024-05-18"),
        ]:
            filter_window = partial(
                recent_window, until=utc_time(until), length=timedelta(hours=20)
            )
            assert (
                expected_filter
                in re.search(
                    r"PartitionFilters: [^\]]*", get_final_plan(filter_window(feed_df))
                )[0]
            )
            assert (
                filter_window(feed_df).count()
                == filter_window(feed_df.drop("event_date")).count()
                > 0
            )


@pytest.mark.parametrize("name", ["alert_check_job", "users_online_now"])
def test_monitoring_queries_scan_only_required_partitions(
    all_plans, dated_tables, name
):
    scans = re.findall(
        r"FileScan.*_actions.*(PartitionFilters: [^\]]*)", all_plans(name, dated_tables)
    )
    assert scans and all(
        "2024-05-19" in scan and "2024-05-17" not in scan for scan in scans
    )


def test_unpack_presence_emits_one_row_per_set_bit_without_filtering(spark):
    masks = [1, 2**62, -(2**63), -1, 0b1011 << 30]
    packed = create_local_df(
        spark,
        [(64 * n, mask) for n, mask in enumerate(masks)],
        "block long, steps long",
    )
    unpacked = unpack_presence(packed)
    assert rows(unpacked) == [
        (64 * n + bit,)
        for n, mask in enumerate(masks)
        for bit in range(64)
        if mask >> bit & 1
    ]
    assert "Filter" not in get_final_plan(unpacked)


@pytest.mark.parametrize("name", ["slice_forecasts", "damped_trend_search"])
def test_model_fits_are_distributed_across_partitions(spark, small_tables, name):
    assert (
        max_partition_share(materialize(BATCH_QUERIES[name](spark, small_tables))) < 0.4
    )


def test_top_n_applies_partial_limit_before_shuffle(all_plans):
    assert re.search("WindowGroupLimit.*Partial", all_plans("top_posts_weekly"))


@pytest.fixture
def wide_spark(unhelpful_spark):
    conf = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"}
    with settings(unhelpful_spark, conf):
        yield unhelpful_spark


def max_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_skewed_keys_and_weights_are_distributed_across_partitions(wide_spark):
    id_col = F.col("id")
    skewed_df = wide_spark.range(60_000).withColumn(
        "key", F.when(id_col % 2 == 0, 0).otherwise(id_col % 500)
    )
    assert (
        max_partition_share(
            joins.with_group_aggregates(skewed_df, ["key"], F.count("*").alias("rows"))
        )
        < 0.15
    )
    assert max_partition_share(ranking.midranks(skewed_df, "key")) < 0.15
    ranked_df = ranking.with_row_numbers(skewed_df, [], "key", "id")
    assert max_partition_share(ranked_df) < 0.4
    assert [row.place for row in ranked_df.orderBy("key", "id").collect()] == list(
        range(1, 60_001)
    )
    weighted_df = wide_spark.range(20_000).withColumn(
        "weight", F.when(id_col == 0, 20_000).otherwise(1)
    )
    assert (
        max_partition_share(
            sampling.weighted_sample(weighted_df, "id", "weight", 30_000, seed=0)
        )
        < 0.15
    )


# Too low to broadcast 1,000 users, but high enough for the few sample request rows that are exploded into draws.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "32k"}


def get_draw_join_strategies(plan):
    """Return the (join strategy, build side) pairs used to join draws to users. The build side may be empty."""
    return set(re.findall(r"(\w+Join) .*place#.*Inner(?:, Build(\w+))?", plan))


def test_draws_are_not_broadcast_when_users_exceed_broadcast_threshold(spark):
    arm = [(user % 7, 10) for user in range(500)]
    units, experiments_df = make_units_df(spark, arm, arm)
    sizes = sampling.sample_sizes(units, experiments_df)

    def compute_histogram():
        histogram_df = resampling.p_value_histogram(
            resampling.aa_p_values(units, sizes, 40, "welch"), sizes
        )
        return get_draw_join_strategies(get_final_plan(histogram_df)), rows(
            histogram_df
        )

    join_strategies, histogram_rows = compute_histogram()
    assert join_strategies == {("BroadcastHashJoin", "Right")}
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert compute_histogram() == ({("SortMergeJoin", "")}, histogram_rows)


def test_user_day_activity_sorts_once_and_avoids_stacked_aggregates_and_receiver_skew(
    wide_spark,
):
    feed_df = make_feed_df(
        wide_spark, [make_feed_action(0, "05-01 09:00", os="Android")]
    )
    messages_df = make_messages_df(
        wide_spark, [message(sender, 0, "05-01 10:00") for sender in range(1, 3_001)]
    )
    user_days = activity.user_day_activity(feed_df, messages_df)
    plan_nodes = re.findall(
        r"Sort |HashAggregate|Exchange|Scan", get_final_plan(user_days)
    )
    assert plan_nodes.count("Sort ") == 1
    assert all(
        {"Exchange", "Scan"} & set(adjacent_nodes)
        for adjacent_nodes in pairwise(plan_nodes)
    )
    assert max_partition_share(activity._aggregate_message_activity(messages_df)) < 0.15
    assert rows(user_days) == [
        (day("05-01"), 0, "Android", 1, 30, 1, 0, 3_000, 0, 3_000, 0),
        *[
            (day("05-01"), sender, "iOS", 1, 30, 0, 0, 0, 1, 0, 1)
            for sender in range(1, 3_001)
        ],
    ]


@pytest.fixture(scope="module")
def split_checks(spark, tmp_path_factory):
    """Return (join strategies, output directory) for A/A runs with users below and above the broadcast threshold."""
    events = [
        make_feed_action(user, "05-01 10:00", action, exp_group=user % 2)
        for user in range(1_000)
        for action in ["view"] * (1 + user % 5) + ["like"] * (user % 3)
    ]

    def run_aa_job(conf):
        output_dir = str(tmp_path_factory.mktemp("aa"))
        period = Period(day("05-01"), day("05-01"))
        with settings(spark, conf), mock.patch.object(
            jobs, "deliver", wraps=jobs.deliver
        ) as deliver_spy:
            jobs.run_aa_test(
                spark,
                make_feed_df(spark, events),
                output_dir,
                period,
                (0, 1),
                replicates=40,
            )
            output_dfs = {
                call.args[2]: call.args[0] for call in deliver_spy.call_args_list
            }
            return (
                get_draw_join_strategies(get_final_plan(output_dfs["p_values"])),
                output_dir,
            )

    return run_aa_job({}), run_aa_job(LOW_BROADCAST_THRESHOLD_CONF)


def test_large_aa_job_builds_charts_without_broadcasting_draws(spark, split_checks):
    (_, broadcast_dir), (join_strategies, sort_merge_dir) = split_checks
    assert join_strategies == {("SortMergeJoin", "")}
    for chart in ("p_value_density", "ctr_histograms"):
        expected = rows(spark.read.parquet(f"{broadcast_dir}/{chart}"))
        assert rows(spark.read.parquet(f"{sort_merge_dir}/{chart}")) == [
            pytest.approx(row, rel=1e-12) for row in expected
        ]


def test_aa_job_results_are_independent_of_join_strategy(spark, split_checks):
    join_strategies, output_dirs = zip(*split_checks)
    assert join_strategies == (
        {("BroadcastHashJoin", "Right")},
        {("SortMergeJoin", "")},
    )
    for table, expected_count in {
        "p_values": 40,
        "p_value_histogram": 100,
        "verdict": 1,
    }.items():
        broadcast_rows, sort_merge_rows = (
            rows(spark.read.parquet(f"{path}/{table}")) for path in output_dirs
        )
        assert (
            sort_merge_rows == broadcast_rows and len(sort_merge_rows) == expected_count
        )


def make_skewed_feed(spark, num_rows, num_partitions):
    """Build one user's views of one post, one second apart, materialized to prevent constant folding."""
    columns = {
        name: F.lit(value) for name, value in make_feed_action(1, "05-01 00:00").items()
    }
    feed_df = spark.range(0, num_rows, 1, num_partitions).withColumns(
        columns | {"time": F.timestamp_seconds("id")}
    )
    return materialize(feed_df.drop("id"))


@pytest.mark.parametrize("scan_tasks", [5, 10])
def test_posts_and_users_are_not_shuffled_once_per_slice(wide_spark, scan_tasks):
    plan = get_final_plan(
        series.metric_series(make_skewed_feed(wide_spark, 1_000, scan_tasks))
    )
    shuffles = re.findall("Exchange .*", plan)
    assert not [
        shuffle
        for shuffle in shuffles
        if "dimension" in shuffle and re.search("post_id|user_id", shuffle)
    ]
    partitioning_pattern = rf"\(user_id#\w+, post_id#\w+, step#\w+, {4 * scan_tasks}\)"
    assert re.search(
        rf"Exchange hashpartitioning{partitioning_pattern}.*\n.*Sort ", plan
    )


def test_slices_handle_null_attributes_duplicate_rows_and_users_in_multiple_slices(
    wide_spark,
):
    events = [
        *[make_feed_action(1, "05-01 09:00", os=None)] * 2,
        make_feed_action(1, "05-01 10:00", "like", os="unknown", country=None),
        make_feed_action(1, "05-01 11:00", os=None, post_id=2, source=""),
        make_feed_action(1, "05-01 12:00"),
        make_feed_action(None, "05-01 13:00", os=None, post_id=None),
        make_feed_action(2, "05-03 09:00", None, os=None, post_id=None),
    ]
    series_df = series.metric_series(make_feed_df(wide_spark, events).repartition(5))
    unknown_os_df = series_df.filter("dimension = 'os' AND dimension_value = 'unknown'")
    assert rows(
        unknown_os_df.groupBy("event_date", "is_gap")
        .pivot("metric", list(series.METRICS))
        .sum("value")
    ) == [
        (day("05-01"), False, 1, 2, 4, 1, 0.25),
        (day("05-02"), True, 0, 0, 0, 0, None),
        (day("05-03"), False, 1, 0, 0, 0, None),
    ]
    assert series.metric_series(make_feed_df(wide_spark, [])).isEmpty()
