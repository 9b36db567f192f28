"""Exact distinct counts per time step, using bitmaps to reduce shuffle size.

Counting users per day normally shuffles one row per user and day. Here each user has one bitmap per
block of 64 steps, with a bit set for each step they were present in. Bitmaps can be merged with
bitwise OR across attribute values or micro-batches, and are unpacked only for the final count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns

BLOCK_STEPS = 64


def pack_presence(
    events: DataFrame,
    step: Column,
    by: Sequence[str],
    identities: Sequence[Sequence[str]],
    counts: Sequence[str] = (),
    detail: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into per-entity presence bitmaps in a single pass.

    ``step`` is the time step index. Each item of ``identities`` lists the key columns of one entity
    type, such as ``["user_id"]``; those columns are null in other grouping sets. The ``counts``
    columns are summed in a separate grouping set, with one row per step and ``detail`` value.
    """
    offset = F.pmod("step", F.lit(BLOCK_STEPS)).cast("int")
    encoded = events.withColumn("step", step).withColumns(
        {
            "block": F.col("step") - offset,
            "steps": F.call_function("shiftleft", F.lit(1).cast("long"), offset),
        }
    )
    key_sets = [*identities, *([["step", *detail]] if counts else [])]
    keys = [*by, "block", *[name for key_set in key_sets for name in key_set]]
    totals = [
        F.when(F.grouping("step") == 0, F.sum(name)).alias(name) for name in counts
    ]
    grouped = encoded.groupingSets(
        [[*by, "block", *key_set] for key_set in key_sets], *keys
    )
    return grouped.agg(F.bit_or("steps").alias("steps"), *totals)


def merge_presence(packed: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Merge packed rows with matching keys by OR-ing their bitmaps and summing ``counts``."""
    keys = [name for name in packed.columns if name not in ("steps", *counts)]
    return packed.groupBy(*keys).agg(
        F.bit_or("steps").alias("steps"), *sum_columns(*counts)
    )


def unpack_presence(packed: DataFrame) -> DataFrame:
    """Explode each bitmap into one row per active ``step``, so a plain ``count`` gives a distinct count."""
    offset = F.col("_offset")
    set_bit_rank = F.explode(F.sequence(F.lit(1), F.bit_count("steps")))
    exploded = packed.select("*", set_bit_rank.alias("_nth"), F.lit(0).alias("_offset"))
    # Binary search for the nth set bit: advance if fewer than n bits are set below the new offset.
    for stride in (32, 16, 8, 4, 2, 1):
        set_bits_below = F.bit_count(
            F.call_function("shiftleft", F.col("steps"), BLOCK_STEPS - stride - offset)
        )
        exploded = exploded.withColumn(
            "_offset",
            F.when(set_bits_below < F.col("_nth"), offset + stride).otherwise(offset),
        )
    return exploded.withColumn("step", F.col("block") + offset).drop(
        "block", "steps", "_nth", "_offset"
    )
