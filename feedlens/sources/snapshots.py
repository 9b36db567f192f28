"""Versioned snapshot table in which each version is a full rewrite derived from the previous one."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.sources import files
from feedlens.sources.tables import Table


@dataclass(frozen=True)
class SnapshotTable:
    """Double-buffered table with two alternating directories and a commit marker per version.

    A new version is written to the inactive directory and becomes visible only once its marker
    exists, so a failed job leaves the current version intact. The marker's file name encodes one
    offset per input, recording how much of that input the version includes.
    """

    spark: SparkSession
    location: str
    schema: StructType

    def positions(self) -> list[int]:
        """Return the current version's input offsets, or an empty list before the first commit."""
        return self._current()[1:]

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame before the first commit."""
        version = self._current()[0]
        version_dir = self._folder(version)
        return Table(self.spark, version_dir, self.schema).read_folders(
            [version_dir] if version else []
        )

    def commit(self, df: DataFrame, offsets: Sequence[int]) -> None:
        version = self._current()[0] + 1
        df.to(self.schema).write.mode("overwrite").parquet(self._folder(version))
        files.touch(
            self.spark,
            f"{self.location}/versions/{'_'.join(map(str, [version, *offsets]))}",
        )

    def _current(self) -> list[int]:
        markers = [
            path.rpartition("/")[2]
            for path in files.glob_paths(self.spark, self.location, "versions/[0-9]*")
        ]
        return max(
            (list(map(int, marker.split("_"))) for marker in markers), default=[0]
        )

    def _folder(self, version: int) -> str:
        return f"{self.location}/{'odd' if version % 2 else 'even'}"
