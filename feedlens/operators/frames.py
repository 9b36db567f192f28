"""Reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.functions.dates import date_literal, event_date
from feedlens.periods import Period

# Aggregating repartitioned rows builds two hash tables. With a quarter of a scan task's rows in each,
# together they are half the size of the single table that the scan task would have built.
TASKS_PER_SCAN_TASK = 4


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few parameter rows, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def date_spine(spark: SparkSession, period: Period | None) -> DataFrame:
    """Return one ``event_date`` row per date in the period."""
    offset = F.col("id").cast("int")
    start, num_days = (period.start, period.days) if period else (date.min, 0)
    return spark.range(0, num_days, 1, 1).select(
        F.date_add(date_literal(start), offset).alias("event_date")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_variants(
    key_col: str, variants: Mapping[object, Mapping[str, ColumnOrName]]
) -> Column:
    """Return a generator that emits one row per variant: its key as ``key_col``, then its columns."""
    structs = [
        F.struct(
            F.lit(key).alias(key_col),
            *[to_column(value).alias(k) for k, value in fields.items()],
        )
        for key, fields in variants.items()
    ]
    return F.inline(F.array(*structs))


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    metrics: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows, preserving the partitioning."""
    values = {metric: {"value": F.col(metric).cast(value_type)} for metric in metrics}
    return df.select(*id_cols, explode_variants("metric", values))


def explode_literals(values: Sequence[object]) -> Column:
    """Return a generator that emits one row per value in a short list of literals."""
    return F.explode(F.lit(list(values)))


def explode_range(start: int | date, end: int | date) -> Column:
    """Return a generator that emits one row per integer or date from ``start`` to ``end`` inclusive."""
    if end < start:
        raise ValueError(f"there is nothing from {start} to {end}")
    return F.explode(F.sequence(F.lit(start), F.lit(end)))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilise the cluster."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_shuffle_partitions(log_df: DataFrame) -> int:
    """Estimate the partition count for aggregating a log, keeping partition size constant as it grows.

    A stored log is only planned, not read. Any shuffle in the plan of ``log_df`` would be executed.
    """
    return max(
        parallelism(log_df.sparkSession),
        TASKS_PER_SCAN_TASK * log_df.rdd.getNumPartitions(),
    )


def repartition_by_keys(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by key across all cores before compute-heavy work on small data.

    Adaptive execution sizes partitions by bytes and would otherwise coalesce these rows into one task.
    Spark skips this shuffle if the rows were just grouped by the same keys.
    """
    return df.repartition(parallelism(df.sparkSession), *keys)


def date_span(df: DataFrame, date_col: ColumnOrName = "event_date") -> Period | None:
    """Return the period from the earliest to the latest date in ``df``, or ``None`` if it is empty."""
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    return None if min_date is None else Period(min_date, max_date)


def collect_event_dates(*logs: DataFrame) -> list[date]:
    """Collect the sorted distinct event dates of all logs. At most one row per day reaches the driver."""
    dates_df = union_by_name(
        *[log_df.select(event_date()) for log_df in logs]
    ).distinct()
    return sorted(row.event_date for row in dates_df.collect())
