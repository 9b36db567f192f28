"""Exact incremental aggregation of a stream with arbitrarily late data.

Spark's streaming state offers two choices: a watermark, which drops late rows, or none, which keeps
every key on the executors indefinitely. Here each micro-batch is pre-aggregated per user and written to
a state table on shared storage. A batch looks up only its own users there, computes their deltas, and
applies those to a small table of totals. No other user's rows are shuffled or rewritten, and
executors hold no state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlens.concurrency import run_concurrently
from feedlens.functions.columns import is_in, sum_columns
from feedlens.lineage import materialize
from feedlens.operators.frames import union_by_name
from feedlens.operators.joins import broadcast_if_small, join_groups
from feedlens.sources.schemas import PartitionValue
from feedlens.sources.tables import PartitionedTable, deliver, overwrite_partitions

# Batches rotate through this many directories and are then compacted together, to limit small files.
# A stream's state can only be resumed with the value it was started with.
RECENT_BATCHES = 16

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: run every ``interval``, such as ``1 minute``, or if unset, process available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None


def start(writer: DataStreamWriter, state: str, pace: TriggerConfig) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``state`` and resumes from that checkpoint."""
    writer = writer.option("checkpointLocation", f"{state}/progress")
    if pace.interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=pace.interval).start()


@dataclass(frozen=True)
class IncrementalAggregate:
    """An aggregate over users that is updated incrementally per partition.

    ``reduce`` pre-aggregates a batch of events by partition and ``keys``, and ``merge`` combines the partial
    aggregates of several batches, keeping the schema. ``tally`` rolls them up to ``counts`` that are additive over
    users, grouped by the partition and its other columns. ``publish`` receives the totals of the affected partitions
    and the list of those partitions. It must overwrite its output, because a batch is replayed after a failure.
    """

    keys: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    tally: Callable[[DataFrame], DataFrame]
    counts: Sequence[str]
    publish: Callable[[DataFrame, list[PartitionValue]], None]
    partition: str = "event_date"

    def follow(
        self, stream: DataFrame, state: str, pace: TriggerConfig
    ) -> StreamingQuery:
        """Start the stream, or resume it if ``state`` holds a checkpoint.

        Spark cannot prune columns across ``foreachBatch``, so select those that ``reduce`` needs first.
        """
        return start(
            stream.writeStream.foreachBatch(partial(self.absorb, state)), state, pace
        )

    def absorb(self, state: str, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently, ignoring any output from a failed attempt at the same batch."""
        observation = Observation()
        slot = batch_id % RECENT_BATCHES
        leading_key = self.keys[0]
        metrics = {
            "touched": F.collect_set(self.partition),
            "low": F.min(leading_key),
            "high": F.max(leading_key),
        }
        reduced = self._clustered(self.reduce(batch)).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
        observed = reduced.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
        incoming = deliver(observed, f"{state}/recent", str(slot))
        compacted = PartitionedTable(
            batch.sparkSession, f"{state}/older", incoming.schema, self.partition
        )
        recent = [
            incoming.sparkSession.read.schema(incoming.schema).parquet(
                f"{state}/recent/{n}"
            )
            for n in range(slot)
        ]

        if touched := sorted(observation.get["touched"]):
            changes = self.tally(incoming.drop("batch"))
            if batch_id > 0:
                prior_state = union_by_name(
                    compacted.read_partitions(touched), *recent
                ).filter(F.col("batch") < batch_id)
                in_key_range = F.col(leading_key).between(
                    observation.get["low"], observation.get["high"]
                ) | F.isnull(leading_key)
                prior_state = prior_state.filter(
                    is_in(self.partition, touched) & in_key_range
                )
                changes = self._changes(prior_state, incoming.drop("batch"))
            self._add_to_totals(f"{state}/totals", changes, touched, batch_id)
            logger.info(
                "batch %d updated %d partitions from %s to %s",
                batch_id,
                len(touched),
                touched[0],
                touched[-1],
            )
        if slot == RECENT_BATCHES - 1:
            to_compact = self._clustered(
                union_by_name(*recent, incoming).hint("rebalance", self.partition)
            )
            to_compact.write.mode("append").partitionBy(self.partition).parquet(
                compacted.location
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Sort by partition and leading key, so that lookups can skip most of a file using min/max statistics."""
        return df.sortWithinPartitions(self.partition, self.keys[0])

    def _changes(self, earlier: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the deltas for the batch's users: their updated counts and their negated previous counts."""
        join_keys = [self.partition, *self.keys]
        matched = join_groups(
            earlier,
            broadcast_if_small(incoming.select(*join_keys)),
            join_keys,
            "left_semi",
        )
        # A replayed batch may have compacted rows twice. The batch ID separates these duplicates from valid repeats.
        previous = materialize(self.merge(matched.distinct().drop("batch")))
        retractions = self.tally(previous).withColumns(
            {name: -F.col(name) for name in self.counts}
        )
        return self.tally(self.merge(previous.unionByName(incoming))).unionByName(
            retractions
        )

    def _add_to_totals(
        self,
        location: str,
        changes: DataFrame,
        touched: list[PartitionValue],
        batch_id: int,
    ) -> None:
        """Apply deltas and publish the totals. Partitions are double-buffered to preserve the last good copy."""
        group_columns = [name for name in changes.columns if name not in self.counts]
        version_columns = {"batch": F.lit(batch_id).cast("long"), "copy": F.lit(0)}
        table = PartitionedTable(
            changes.sparkSession,
            location,
            changes.withColumns(version_columns).schema,
            self.partition,
        )
        if table.exists():
            stored = table.read_partitions(touched).filter(F.col("batch") < batch_id)
            latest_copies = (
                stored.groupBy(self.partition).agg(F.max_by("copy", "batch")).collect()
            )
            version_columns["copy"] = is_in(
                self.partition, [value for value, copy in latest_copies if copy == 0]
            ).cast("int")
            changes = changes.unionByName(
                stored.filter(F.col("copy") != version_columns["copy"]).drop(
                    *version_columns
                )
            )
        totals = materialize(
            changes.groupBy(*group_columns).agg(*sum_columns(*self.counts))
        )
        versioned_totals = totals.withColumns(version_columns).repartition(
            min(len(touched), 8), self.partition
        )
        run_concurrently(
            changes.sparkSession,
            partial(
                overwrite_partitions, versioned_totals, location, self.partition, "copy"
            ),
            partial(self.publish, totals, touched),
        )
