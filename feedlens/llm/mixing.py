"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. Each source is capped at ``max_epochs`` repetitions,
and the excess is redistributed to the others. A source's target is then met with full epochs of its
documents, plus one extra copy of a seeded sample.

The plan has one row per source and is computed from word counts alone, so texts are not shuffled
unless there are too many sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.lineage import materialize
from feedlens.llm.tables import with_global_rank
from feedlens.operators.joins import join_groups, join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size`` (word count, 0 for null text), materialized for reuse."""
    size = F.zeroifnull(
        F.regexp_count(F.col("text").cast("string"), F.lit(WORD_PATTERN))
    ).cast("long")
    return materialize(documents.select("doc_id", "source", size.alias("size")))


def assign_cyclic_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, with sources sorted by code point and nulls last."""
    ranked = with_global_rank(
        df.select("source").distinct(), F.asc_nulls_last("source")
    )
    weight_index = (F.col("rank") % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    volume: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Allocate ``volume`` times the total word count of ``sizes`` across the sources.

    Returns one row per ``source`` with its ``source_size``, ``target``, number of full ``epochs`` and ``cutoff``.
    Documents whose sampling hash under ``seed`` is at most the cutoff get one extra copy. The sampled word count
    is within half a document of the target, where rows with the same id count as one document.

    ``weights`` has one row per source. Null is treated as a regular source. A source with no words or no
    positive weight gets a target of 0. If the budget exceeds the combined caps, every source stops at its cap.
    """
    if volume < 0 or max_epochs < 0:
        raise ValueError("volume and max_epochs cannot be negative")
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows")
    )
    sources = join_groups(
        totals, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        sources.withColumn(
            "weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0))
        )
    )
    total_words, max_rows = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.max("rows"))
    ).first()

    cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        cap, F.col("weight") * _solve_water_filling(sources, cap, volume * total_words)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    targets = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
    cutoffs = _compute_cutoffs(
        sizes, targets, seed, max((max_rows.bit_length() + 1) // 2, 1)
    )
    return join_groups(targets, cutoffs, ["source"], "left").withColumn(
        "seed", F.lit(seed)
    )


def _solve_water_filling(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return the words per unit of weight, capping sources and redistributing the excess until convergence."""
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * level
        num_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _sampling_hash(seed: Column) -> Column:
    return F.xxhash64(seed, F.col("doc_id"))


def _compute_cutoffs(
    sizes: DataFrame, targets: DataFrame, seed: int, block_bits: int
) -> DataFrame:
    """Find each source's cutoff by selecting documents in hash order while that brings it closer to its target.

    Totals per hash block identify the block where the target is reached, and only that block's documents are
    sorted. With about sqrt(n) blocks for a source of n rows, window partitions are limited to about sqrt(n) rows.
    """
    sample_hash = _sampling_hash(F.lit(seed))
    shift = 64 - block_bits
    hashed = sizes.select(
        "source",
        "size",
        sample_hash.alias("draw"),
        F.shiftright(sample_hash, shift).alias("block"),
    )
    remainders = targets.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("missing"),
    )
    blocks = join_lookup(
        hashed.groupBy("source", "block").agg(*sum_columns("size")),
        remainders,
        ["source"],
        nulls_match=True,
    )
    needed_blocks = _subtract_preceding_sizes(blocks, "block").filter(
        F.col("missing") > 0
    )
    boundary_blocks = needed_blocks.groupBy("source").agg(
        F.max("block").alias("last"), F.min("missing").alias("missing")
    )

    boundary_rows = join_lookup(
        hashed, boundary_blocks, ["source"], nulls_match=True
    ).filter(F.col("block") == F.col("last"))
    documents = _subtract_preceding_sizes(
        boundary_rows.groupBy("source", "last", "missing", "draw").agg(
            *sum_columns("size")
        ),
        "draw",
    )
    max_selected_hash = F.max(
        F.when(F.col("size") / 2 < F.col("missing"), F.col("draw"))
    )
    prev_block_end = F.try_subtract(F.shiftleft(F.max("last"), shift), F.lit(1))
    return documents.groupBy("source").agg(
        F.coalesce(max_selected_hash, prev_block_end).alias("cutoff")
    )


def _subtract_preceding_sizes(df: DataFrame, order_col: str) -> DataFrame:
    """Subtract the cumulative ``size`` of the source's preceding rows from ``missing``."""
    running_total = F.sum("size").over(Window.partitionBy("source").orderBy(order_col))
    return df.withColumn("missing", F.col("missing") - (running_total - F.col("size")))


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Wrap each input row in a ``row`` struct, join its source's plan and compute its number of ``copies``."""
    wrapped = df.select("doc_id", "source", F.struct("*").alias("row"))
    joined = join_lookup(wrapped, plan, ["source"], nulls_match=True)
    extra_copy = F.when(_sampling_hash(F.col("seed")) <= F.col("cutoff"), 1).otherwise(
        0
    )
    return joined.withColumn("copies", F.col("epochs") + extra_copy)


def allocate_documents(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``sizes`` with its source's size and target, ``copies`` and allocated words (``taken``)."""
    allocated_words = (F.col("row.size") * F.col("copies")).alias("taken")
    return _join_plan(sizes, plan).select(
        "doc_id",
        "row.size",
        "source_size",
        "target",
        allocated_words,
        "source",
        "copies",
    )


def apply_mixture(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row as many times as the plan specifies, preserving all columns."""
    repeats = F.array_repeat(F.lit(True), F.col("copies").cast("int"))
    return _join_plan(documents, plan).select("row", F.explode(repeats)).select("row.*")
