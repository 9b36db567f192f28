"""Training data sampling for document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.tables import sanitize_text
from feedlens.operators.joins import with_group_aggregates

NUM_FOLDS = 5
NUM_SHARDS = 8


def held_out(key: str = "doc_id") -> Column:
    """Flag rows in the 20% test split: those where the CRC-32 of the id, cast to string, is divisible by 5."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string")) % NUM_FOLDS == 0, F.lit(False)
    ).alias("held_out")


def sample_balanced(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of full ``text`` and ``label``, with classes as balanced as possible.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels are dropped; duplicate ids are deduplicated,
    keeping the maximum label and text. Ids are sampled first and then broadcast, so only the sampled texts
    are shuffled. The result has ``NUM_SHARDS`` partitions, each sorted by the seeded hash ``draw``. Neither
    the partition assignment nor the order depends on how the input is partitioned.
    """
    matched_labels = labels.dropna().join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduped_labels = materialize(
        matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    uniform = F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5
    sampled_ids = (
        with_group_aggregates(deduped_labels, ["label"], F.count("*").alias("rows"))
        .withColumn("turn", uniform * F.col("rows"))
        # "turn" estimates a row's rank within its label, so rows far past the limit can be pruned before sorting.
        .filter(F.col("turn") <= 2 * max_rows + 100)
        .orderBy("turn", "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", sanitize_text()).join(
        F.broadcast(sampled_ids), "doc_id"
    )
    doc_hash = F.xxhash64(F.lit(seed + 1), "doc_id")
    sharded = texts.withColumns(
        {"draw": doc_hash, "shard": F.pmod(doc_hash, F.lit(NUM_SHARDS)).cast("int")}
    )
    by_document = sharded.repartitionById(NUM_SHARDS, "shard").groupBy(
        "shard", "draw", "turn", "label"
    )
    return materialize(
        by_document.agg(F.max("text").alias("text")).sortWithinPartitions(
            "shard", "draw"
        )
    )
