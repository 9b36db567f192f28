"""Partitioned output tables in Spark's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.functions.columns import is_in
from feedlens.lineage import materialize
from feedlens.sources.marks import build_completion_marker, marker_covers_cutoff
from feedlens.sources.schemas import PartitionValue

LOAD_MARKER_PROPERTY = "feedlens.loaded"


@dataclass(frozen=True)
class CatalogTable:
    """Catalog-backed equivalent of ``tables.PartitionedTable``. The table is created on first use."""

    spark: SparkSession
    name: str
    schema: StructType
    partition: str

    def create(self) -> None:
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()})"
            f" USING parquet PARTITIONED BY ({self.partition})"
        )

    def read(self) -> DataFrame:
        return self._table().select(*self.schema.names)

    def read_partitions(self, partitions: Collection[PartitionValue]) -> DataFrame:
        return self.read().filter(is_in(self.partition, partitions))

    def append(self, rows: DataFrame) -> None:
        rows.to(self._table().schema).hint(
            "rebalance", self.partition
        ).write.insertInto(self.name)

    def replace(self, rows: DataFrame, partitions: Collection[PartitionValue]) -> None:
        """Overwrite the given partitions with ``rows`` in one job. All rows must belong to these partitions."""
        rows = materialize(rows.to(self._table().schema))
        self._set_marks(partitions, "")
        nonempty_partitions = {
            row[0] for row in rows.select(self.partition).distinct().collect()
        }
        existing_specs = {
            row[0] for row in self._sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        }
        for value in set(partitions) - nonempty_partitions:
            if f"{self.partition}={value}" in existing_specs:
                self._sql(
                    f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({self.partition} = '{value}') TABLE {{nothing}}",
                    nothing=rows.drop(self.partition).limit(0),
                )
        self._overwrite_dynamically(rows)

    def mark_finished(
        self, partitions: Collection[PartitionValue], cutoff: datetime | None = None
    ) -> None:
        self._set_marks(partitions, build_completion_marker(cutoff))

    def unfinished(
        self, partitions: Collection[PartitionValue], cutoff: datetime | None = None
    ) -> list[PartitionValue]:
        self.create()
        properties = dict(self._sql("SHOW TBLPROPERTIES IDENTIFIER(:name)").collect())
        markers = {
            value: properties.get(f"{LOAD_MARKER_PROPERTY}.{value}")
            for value in partitions
        }
        return [
            value
            for value, marker in markers.items()
            if not (marker and marker_covers_cutoff(marker, cutoff))
        ]

    def _set_marks(self, partitions: Collection[PartitionValue], marker: str) -> None:
        if partitions:
            properties = ", ".join(
                f"'{LOAD_MARKER_PROPERTY}.{value}' = '{marker}'" for value in partitions
            )
            self._sql(f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({properties})")

    def _overwrite_dynamically(self, rows: DataFrame) -> None:
        """Run a dynamic partition overwrite in a new session, as catalog tables take the mode from the session."""
        write_session = self.spark.newSession()
        view_name = f"rows_{uuid.uuid4().hex}"
        write_session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        write_session.catalog.setCurrentCatalog(self.spark.catalog.currentCatalog())
        write_session.catalog.setCurrentDatabase(self.spark.catalog.currentDatabase())
        rows.createGlobalTempView(view_name)
        try:
            view_df = write_session.table(
                f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
            view_df.hint("rebalance", self.partition).write.insertInto(
                self.name, overwrite=True
            )
        finally:
            self.spark.catalog.dropGlobalTempView(view_name)
        self.spark.catalog.refreshTable(self.name)

    def _table(self) -> DataFrame:
        self.create()
        return self.spark.table(self.name)

    def _sql(self, statement: str, **dataframes: DataFrame) -> DataFrame:
        return self.spark.sql(statement, args={"name": self.name}, **dataframes)
