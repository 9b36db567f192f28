"""Table readers and date constants for the standard queries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.experiments import Experiments
from feedlens.periods import Period
from feedlens.sources import logs

RUN_DATE = date(2024, 5, 20)
CHECK_TIME = datetime(2024, 5, 19, 18, 0, tzinfo=timezone.utc)
HISTORY = Period(date(2024, 3, 2), date(2024, 5, 19))

# The pre-experiment week, used for the A/A test and as a baseline, and the experiment week.
BASELINE_WEEK = Period(date(2024, 3, 22), date(2024, 3, 28))
EXPERIMENT_WEEK = Period(date(2024, 3, 29), date(2024, 4, 4))

FLASHMOB = Period(date(2024, 4, 12), date(2024, 4, 18))
BEFORE_FLASHMOB = Period(date(2024, 4, 1), date(2024, 4, 11))


def table_path(folder: str, table_name: str) -> str:
    return f"{folder}/{table_name}.parquet"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_feed(spark, table_path(folder, "feed_actions"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_messages(spark, table_path(folder, "message_actions"))


def read_logs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return feed(spark, folder), messages(spark, folder)


def campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_campaigns(spark, table_path(folder, "campaigns"))


def experiment_table(spark: SparkSession, folder: str) -> DataFrame:
    return logs.read_experiments(spark, table_path(folder, "experiments"))


def experiments(spark: SparkSession, folder: str) -> Experiments:
    return Experiments.from_table(experiment_table(spark, folder))
