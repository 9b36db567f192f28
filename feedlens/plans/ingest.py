"""Jobs that ingest text extracts into the event logs and run data quality checks on the logs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.concurrency import run_concurrently
from feedlens.functions.dates import event_date
from feedlens.lineage import materialize
from feedlens.operators.extracts import STATUS_LOADED, get_extract_schema, parse_lines
from feedlens.operators.filters import filter_period
from feedlens.operators.frames import union_by_name
from feedlens.operators.validation import validate_logs
from feedlens.periods import Period
from feedlens.sources import schemas
from feedlens.sources.catalog import CatalogTable
from feedlens.sources.logs import Source, read_feed, read_lines, read_messages
from feedlens.sources.schemas import BIGINT, DATE, TEXT, build_schema
from feedlens.sources.tables import (
    PartitionedTable,
    Table,
    deliver,
    open_partitioned_table,
)

QUARANTINE_SCHEMA = StructType([*schemas.LINES_SCHEMA, *build_schema(reason=TEXT)])

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineLoader:
    """Loads valid lines into a date-partitioned event table and invalid lines into a quarantine table."""

    fields: StructType
    events: PartitionedTable | CatalogTable
    quarantine: Table

    @classmethod
    def open(
        cls, spark: SparkSession, log_schema: StructType, target: str, quarantine: str
    ) -> LineLoader:
        table_schema = StructType(
            [*build_schema(line_id=BIGINT), *log_schema, *build_schema(event_date=DATE)]
        )
        return cls(
            get_extract_schema(log_schema),
            open_partitioned_table(spark, target, table_schema),
            Table(spark, quarantine, QUARANTINE_SCHEMA),
        )

    def load(self, lines: DataFrame) -> None:
        """Append only lines that have not been written yet, so a partial load can be safely retried.

        Existing rows are matched on ``line_id``. The lookup is limited to this batch's date
        partitions and ID range, so its cost does not grow with the table.
        """
        is_valid = F.col("status") == STATUS_LOADED
        parsed_df = materialize(
            parse_lines(lines, self.fields).withColumns(
                {
                    "event_date": event_date(),
                    "raw_line": F.when(~is_valid, F.col("raw_line")),
                }
            )
        )
        min_id, max_id, event_dates, total_count, invalid_count = parsed_df.agg(
            F.min("line_id"),
            F.max("line_id"),
            F.collect_set("event_date"),
            F.count("*"),
            F.count_if(~is_valid),
        ).first()
        logger.info(
            "parsed %d lines, of which %d cannot be loaded", total_count, invalid_count
        )

        def exclude_existing(df: DataFrame, existing_df: DataFrame) -> DataFrame:
            return df.join(
                existing_df.filter(F.col("line_id").between(min_id, max_id)),
                "line_id",
                "left_anti",
            )

        valid_df = exclude_existing(
            parsed_df.filter(is_valid), self.events.read_partitions(event_dates)
        )
        timestamped_df = valid_df.withColumn("loaded_at", F.current_timestamp())
        invalid_df = exclude_existing(
            parsed_df.filter(~is_valid), self.quarantine.read()
        ).withColumnRenamed("status", "reason")
        run_concurrently(
            lines.sparkSession,
            lambda: self.events.append(timestamped_df),
            lambda: self.quarantine.append(invalid_df),
        )

    def outcomes(self) -> DataFrame:
        """Return the ``status`` of every loaded or quarantined line, with parsed fields for loaded lines."""
        return union_by_name(
            self.events.read().withColumn("status", F.lit(STATUS_LOADED)),
            self.quarantine.read().withColumnRenamed("reason", "status"),
        ).select("line_id", "status", *self.fields.names)


def _load(
    spark: SparkSession,
    log_schema: StructType,
    lines: Source,
    target: str,
    quarantine: str,
) -> DataFrame:
    loader = LineLoader.open(spark, log_schema, target, quarantine)
    loader.load(read_lines(spark, lines))
    return loader.outcomes()


def load_feed_lines(
    spark: SparkSession, lines: Source, target: str, quarantine: str
) -> DataFrame:
    """Load extract lines into a feed table, quarantining invalid lines with a rejection reason."""
    return _load(spark, schemas.FEED_SCHEMA, lines, target, quarantine)


def load_message_lines(
    spark: SparkSession, lines: Source, target: str, quarantine: str
) -> DataFrame:
    """Load extract lines into a message table, quarantining invalid lines with a rejection reason."""
    return _load(spark, schemas.MESSAGES_SCHEMA, lines, target, quarantine)


def check_logs(
    spark: SparkSession,
    feed: Source,
    messages: Source,
    output: str,
    period: Period | None = None,
) -> DataFrame:
    """Validate both log schemas and write daily counts of rows with data quality issues as ``checks``."""
    logs = read_feed(spark, feed), read_messages(spark, messages)
    return deliver(
        validate_logs(*[filter_period(log, period) for log in logs]), output, "checks"
    )
