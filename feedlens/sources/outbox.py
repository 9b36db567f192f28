"""Outbox for notifications awaiting delivery.

Jobs write their digests and alerts here for a chat or email integration to consume.
Each topic is a separate table with ``message_id`` and ``message`` columns alongside its metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.sources.schemas import TEXT, build_schema
from feedlens.sources.tables import Table

OUTBOX_SCHEMA = build_schema(message_id=TEXT, message=TEXT)


def with_message_id(
    messages: DataFrame, topic: str, *key_cols: ColumnOrName
) -> DataFrame:
    """Add a ``message_id`` derived from the topic and key columns, so it is stable across reruns."""
    key_parts = [to_column(column).cast("string") for column in key_cols]
    return messages.withColumn("message_id", F.concat_ws("/", F.lit(topic), *key_parts))


@dataclass(frozen=True)
class Outbox:
    spark: SparkSession
    location: str

    def folder(self, topic: str) -> str:
        return f"{self.location}/{topic}"

    def post(self, topic: str, messages: DataFrame, *key_cols: ColumnOrName) -> None:
        """Append messages whose key is not yet in the topic. Existing messages are never updated."""
        keyed_messages = with_message_id(messages, topic, *key_cols)
        Table(self.spark, self.folder(topic), keyed_messages.schema).append_new(
            keyed_messages, ["message_id"]
        )

    def read(self, topic: str, schema: StructType = OUTBOX_SCHEMA) -> DataFrame:
        """Read a topic's messages with the given ``schema``."""
        return Table(self.spark, self.folder(topic), schema).read()

    def attach(
        self, topic: str, name: str, chart_df: DataFrame, *partition_cols: str
    ) -> None:
        """Write chart data as an attachment to a topic, overwriting any previous version."""
        chart_df.write.mode("overwrite").partitionBy(*partition_cols).parquet(
            self.attachment(topic, name)
        )

    def attachment(self, topic: str, name: str) -> str:
        return f"{self.location}/charts/{topic}/{name}"
