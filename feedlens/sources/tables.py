"""Output tables that support idempotent writes across job retries and reruns."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.concurrency import run_concurrently
from feedlens.lineage import materialize
from feedlens.sources import files
from feedlens.sources.catalog import CatalogTable
from feedlens.sources.logs import parse_source
from feedlens.sources.marks import (
    COMPLETION_MARKER,
    build_completion_marker,
    marker_covers_cutoff,
)
from feedlens.sources.schemas import PartitionValue

logger = logging.getLogger(__name__)


def deliver(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a job's result to ``folder/name``, overwriting any previous output, and read it back.

    Reading it back truncates the lineage, so downstream steps do not recompute the result.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    logger.info("delivered %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_results(folder: str, **results: DataFrame) -> dict[str, DataFrame]:
    """Write independent results concurrently with ``deliver``, using each keyword as the output name."""
    spark = next(iter(results.values())).sparkSession
    return dict(
        zip(
            results,
            run_concurrently(
                spark,
                *[partial(deliver, df, folder, name) for name, df in results.items()],
            ),
        )
    )


def overwrite_partitions(rows: DataFrame, location: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``rows``, after all new files are written."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*columns).parquet(location)


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema. Concurrent writers are not supported."""

    spark: SparkSession
    location: str
    schema: StructType

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        files.make_dir(self.spark, self.location)

    def exists(self) -> bool:
        return files.exists(self.spark, self.location)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read_folders([self.location] if self.exists() else [])

    def append(self, rows: DataFrame) -> None:
        rows.to(self.schema).write.mode("append").parquet(self.location)

    def append_new(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table, leaving existing rows unchanged."""
        if self.exists():
            rows = materialize(rows.join(self.read(), list(key_cols), "left_anti"))
            # Spark would otherwise write an empty file on every run with no new rows.
            if rows.isEmpty():
                return
        self.append(rows)

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given directories of the table."""
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return reader.parquet(*paths).select(*self.schema.names)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by a date or integer column."""

    partition: str = "event_date"

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self.read_folders(
            [self._folder(value) for value in self._stored(partitions)]
        )

    def append(self, rows: DataFrame) -> None:
        rebalanced_df = rows.to(self.schema).hint("rebalance", self.partition)
        rebalanced_df.write.mode("append").partitionBy(self.partition).parquet(
            self.location
        )

    def replace(self, rows: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite the given partitions with ``rows``. All rows must belong to these partitions.

        Each partition is written as a single file, so use this for aggregates rather than raw events.
        """
        rows, existing_partitions = rows.to(self.schema), self._stored(partitions)
        if existing_partitions:
            # The new rows may depend on the data being overwritten, and may leave a partition empty.
            rows = materialize(rows)
            nonempty_partitions = {
                row[0] for row in rows.select(self.partition).distinct().collect()
            }
            for value in set(existing_partitions) - nonempty_partitions:
                rows.drop(self.partition).limit(0).write.mode("overwrite").parquet(
                    self._folder(value)
                )
        num_tasks = max(
            1, min(len(partitions), self.spark.sparkContext.defaultParallelism)
        )
        overwrite_partitions(
            rows.repartition(num_tasks, F.xxhash64(self.partition)),
            self.location,
            self.partition,
        )

    def dates(self) -> list[date]:
        """Return the sorted partition values of a date-partitioned table."""
        partition_dirs = files.glob_paths(self.spark, self.location, self._name("*"))
        return sorted(
            date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs
        )

    def mark_finished(
        self, partitions: Collection[PartitionValue], cutoff: datetime | None = None
    ) -> None:
        """Mark partitions as complete, optionally only for arrivals before ``cutoff``. Overwrites clear the marker."""
        marker_paths = [
            f"{self._folder(value)}/{build_completion_marker(cutoff)}"
            for value in partitions
        ]
        run_concurrently(
            self.spark,
            *[partial(files.touch, self.spark, path) for path in marker_paths],
        )

    def unfinished(
        self, partitions: Collection[PartitionValue], cutoff: datetime | None = None
    ) -> list[PartitionValue]:
        """Return the given partitions that are missing, partially loaded or loaded with an earlier cutoff."""
        markers = [
            path.split("/")[-2:]
            for path in files.glob_paths(
                self.spark, self.location, f"*/{COMPLETION_MARKER}*"
            )
        ]
        finished = {
            name for name, marker in markers if marker_covers_cutoff(marker, cutoff)
        }
        return [value for value in partitions if self._name(value) not in finished]

    def _name(self, value: PartitionValue | str) -> str:
        return f"{self.partition}={value}"

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.location}/{self._name(value)}"

    def _stored(self, partitions: Collection[PartitionValue]) -> list[PartitionValue]:
        return [
            value
            for value in partitions
            if files.exists(self.spark, self._folder(value))
        ]


def open_partitioned_table(
    spark: SparkSession,
    target: str,
    schema: StructType,
    partition_col: str = "event_date",
) -> PartitionedTable | CatalogTable:
    """Return a ``CatalogTable`` for a ``table:<name>`` target, or a ``PartitionedTable`` for a path."""
    target_type, location = parse_source(target)
    if target_type == "table":
        return CatalogTable(spark, location, schema, partition_col)
    return PartitionedTable(spark, target, schema, partition_col)
