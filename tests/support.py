"""Helpers for building small tables and comparing results. All test data is synthetic."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.operators.experiments import Experiments
from feedlens.operators.frames import create_local_df
from feedlens.operators.joins import BROADCAST_THRESHOLD_KEY
from feedlens.periods import Period
from feedlens.sources import schemas

TABLE_SCHEMAS = {
    "feed_actions": schemas.FEED_SCHEMA,
    "message_actions": schemas.MESSAGES_SCHEMA,
    "feed_lines": schemas.LINES_SCHEMA,
    "message_lines": schemas.LINES_SCHEMA,
    "experiments": schemas.EXPERIMENTS_SCHEMA,
    "campaigns": schemas.CAMPAIGNS_SCHEMA,
}

# Use a session time zone far from UTC and disable size-based broadcast joins.
ADVERSARIAL_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    BROADCAST_THRESHOLD_KEY: "-1",
}


def utc_time(text):
    """Parse a string like ``05-19 17:45`` as a UTC datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}").replace(tzinfo=timezone.utc)


def day(text):
    """Parse a string like ``05-19`` as a date in 2024."""
    return date.fromisoformat(f"2024-{text}")


def _make_event(user_id, time, fields):
    time = utc_time(time) if isinstance(time, str) else time
    defaults = {"os": "iOS", "source": "organic", "gender": 1, "age": 30}
    return {
        "user_id": user_id,
        "time": time,
        "loaded_at": time + timedelta(minutes=1),
        **defaults,
        **fields,
    }


def make_feed_action(user_id, time, kind="view", **fields):
    """Build a feed action record."""
    defaults = {"post_id": 1, "action": kind, "country": "Velmora", "exp_group": 0}
    return _make_event(user_id, time, defaults | fields)


def message(user_id, receiver_id, time, **fields):
    """Build a message record."""
    return _make_event(user_id, time, {"receiver_id": receiver_id, **fields})


def _to_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema):
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def make_feed_df(spark, records):
    return make_df(spark, records, schemas.FEED_SCHEMA)


def make_messages_df(spark, records):
    return make_df(spark, records, schemas.MESSAGES_SCHEMA)


def write_parquet_atomically(path, records, schema):
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    temp_path = Path(path).with_name("_unfinished")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, schema), temp_path)
    temp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write the input tables for the standard queries and return their directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_atomically(
            f"{data_dir}/{name}.parquet", tables.get(name, []), schema
        )
    return str(data_dir)


def run_sql(sql, data_dir):
    """Run DuckDB SQL over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(row):
    non_float_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_keys), [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _to_tuples(table):
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns]))


def rows(df, *columns):
    """Collect a DataFrame's rows as tuples in ascending order, nulls last, with timestamps in UTC."""
    records = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_match, a, b))
    ]
    assert (len(actual_rows), mismatches[:3]) == (len(expected_rows), [])


def assert_matches_sql(df, sql, data_dir):
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def list_data_files(data_dir):
    """Return the relative paths of all data files under ``data_dir``. A rewritten file gets a new name."""
    return {str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("part-*")}


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield spark
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_units_df(spark, control, test):
    """Build one experiment's units DataFrame and definition from each arm's ``(likes, views)`` pairs."""
    arms = [(0, pair) for pair in control] + [(1, pair) for pair in test]
    units = [
        (
            1,
            group,
            group == 0,
            group == 1,
            user_id,
            int(views),
            int(likes),
            likes / views if views else None,
        )
        for user_id, (group, (likes, views)) in enumerate(arms)
    ]
    schema = (
        "experiment_id long, exp_group int, is_control boolean, is_test boolean,"
        " user_id long, views long, likes long, ctr double"
    )
    week = Period(day("05-01"), day("05-07"))
    return create_local_df(spark, units, schema), Experiments.of_pairs(
        spark, week, [(0, 1)]
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(owner, name, call=1):
    """Inject a crash into a function or method on call number ``call`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, crash_or_delegate), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def computed_ahead(request, test, compute):
    """Yield a mapping from each selected case of ``test`` to a future of ``compute(**params)``.

    Query planning dominates the runtime on small tables, so running the queries concurrently is much faster.
    """
    pool = ThreadPoolExecutor(5)
    try:
        cases = [item for item in request.session.items if item.function is test]
        yield {case: pool.submit(compute, **case.callspec.params) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
