"""Exact ranks, running totals and medians for groups too large for one task.

A window ordered over a whole group runs in a single task. To avoid that, rows are split into ordered
blocks: each block is summed independently, and only the block totals are accumulated per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName, to_column
from feedlens.lineage import materialize
from feedlens.operators.joins import join_groups, salt

BLOCKS_PER_DOUBLING = 512
SMALLEST_SCALE = 1e-9


def value_block(value: ColumnOrName) -> Column:
    """Map a value to an order-preserving block ID. Values in a block are within 0.14% of each other.

    The logarithmic scale spreads out heavy-tailed counts and ratios without sampling the data,
    so block assignment is deterministic across task retries.
    """
    value = to_column(value).cast("double")
    log_magnitude = F.log2(F.abs(value) + SMALLEST_SCALE) - F.log2(
        F.lit(SMALLEST_SCALE)
    )
    return F.floor(F.signum(value) * log_magnitude * BLOCKS_PER_DOUBLING)


def running_total(
    df: DataFrame,
    weight: str,
    by: Sequence[str],
    block: Column,
    *order_by: ColumnOrName,
) -> DataFrame:
    """Compute the cumulative sum of ``weight`` per ``by`` group, ordered by ``block`` and ``order_by``.

    Adds ``before``, the weight of all preceding rows; ``tied``, the weight of rows with the same sort
    key, including the current row; and ``total``, the weight of the whole group.
    """
    blocked_df = df.withColumn("_block", block)
    group_window = Window.partitionBy(*by)
    block_offsets = (
        blocked_df.groupBy(*by, "_block")
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *by,
            "_block",
            (
                F.sum("_weight").over(group_window.orderBy("_block")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    block_window = Window.partitionBy(*by, "_block").orderBy(*order_by)
    tied_weight = F.sum(weight).over(
        block_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    local_sums = blocked_df.withColumns(
        {"before": F.sum(weight).over(block_window) - tied_weight, "tied": tied_weight}
    )
    return (
        join_groups(local_sums, block_offsets, [*by, "_block"])
        .withColumn("before", F.col("_offset") + F.col("before"))
        .drop("_block", "_offset")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group. Sort keys may include strings.

    Blocks are range partitions. They are checkpointed because resampling could change their boundaries.
    """
    ranged_df = df.repartitionByRange(*by, *order_by).withColumns(
        {"_range": F.spark_partition_id(), "_one": F.lit(1)}
    )
    running_counts = running_total(
        materialize(ranged_df), "_one", by, F.col("_range"), *order_by
    )
    return running_counts.select(*df.columns, (F.col("before") + 1).alias("place"))


def midranks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Rank the non-null values of each group from 1, adding ``midrank`` and ``tie_size``.

    Tied rows get their average rank. Ranks are computed from value counts and joined back with a
    salt to handle skew, since one value, such as a CTR of 0, may account for a third of the rows.
    """
    salted_df = df.filter(F.col(value).isNotNull()).withColumn(
        "_salt", salt(*df.columns)
    )
    join_keys = [*by, value, "_salt"]
    ranks = running_total(
        salted_df.groupBy(*join_keys).count(), "count", by, value_block(value), value
    ).select(
        *join_keys,
        (F.col("before") + (F.col("tied") + 1) / 2).alias("midrank"),
        F.col("tied").alias("tie_size"),
    )
    return join_groups(salted_df, ranks, join_keys).drop("_salt")


def exact_median(
    counts: DataFrame, value: str, weight: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values, using ``weight`` as their frequency.

    ``counts`` has one row per group and value. For an even count, the two middle values are averaged.
    """
    preceding_weight = F.col("before")
    total_weight = F.col("total")
    return (
        running_total(
            counts.filter(F.isnotnull(value)), weight, by, value_block(value), value
        )
        .filter(
            (2 * preceding_weight <= total_weight)
            & (2 * (preceding_weight + F.col("tied")) >= total_weight)
        )
        .groupBy(*by)
        .agg(F.avg(value).alias("median"))
    )
