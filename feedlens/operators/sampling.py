"""Random sampling from tables too large for one machine.

Rows are indexed once in a deterministic order based only on their keys. Each draw is a random
position, looked up with a join, so the cost of a sample does not grow with the table, and the same
seed gives the same sample regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from feedlens.functions.hashing import random_bits
from feedlens.functions.ratios import integer_divide
from feedlens.lineage import materialize
from feedlens.operators.experiments import (
    EXPERIMENT_KEYS,
    Experiments,
    arm_sizes,
    explode_arms,
)
from feedlens.operators.frames import (
    explode_range,
    explode_variants,
    parallelism,
    repartition_by_keys,
    union_by_name,
)
from feedlens.operators.joins import broadcast_if_small
from feedlens.operators.ranking import running_total
from feedlens.operators.significance import ARMS

SAMPLE_SIZE = 500

# The indexed rows are split into this many blocks per task. The value does not affect results.
PIECES_PER_TASK = 16


def _running_total_by_hash(
    df: DataFrame, weight: str, by: Sequence[str], key: str
) -> DataFrame:
    """Compute a running total ordered by key hash, which gives balanced blocks for any key distribution."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 32)
    block = F.shiftright(key_hash * PIECES_PER_TASK * parallelism(df.sparkSession), 32)
    return running_total(df, weight, by, block, key_hash, key)


def _sample_distinct_positions(
    seed: pa.Array, users: pa.Array, size: pa.Array
) -> pa.Array:
    requests = zip(seed.to_pylist(), users.to_pylist(), size.to_pylist())
    positions = [
        np.random.default_rng(row_seed).choice(n, k, replace=False)
        for row_seed, n, k in requests
    ]
    return pa.array(positions, pa.list_(pa.int64()))


def sample_sizes(
    units: DataFrame, experiments: Experiments, wanted: int = SAMPLE_SIZE
) -> DataFrame:
    """Count each experiment's units with views per arm, and compute the ``sample_size`` to draw.

    The size is capped at half of the smaller arm; otherwise the replicates would be nearly identical.
    """
    counts = (
        units.filter(F.col("views") > 0).groupBy(*EXPERIMENT_KEYS).agg(*arm_sizes())
    )
    max_size = integer_divide(F.least("control_users", "test_users"), F.lit(2))
    return experiments.complete(counts, ["control_users", "test_users"]).withColumn(
        "sample_size", F.least(max_size, F.lit(wanted)).cast("int")
    )


def subsamples(
    units: DataFrame, sizes: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Draw ``sample_size`` units with views from each arm, without replacement, in each replicate.

    ``sizes`` comes from ``sample_sizes``. Both ``replicate`` and the ``draw`` within it are 1-based.
    """
    viewers = explode_arms(units.filter(F.col("views") > 0)).withColumn(
        "_one", F.lit(1)
    )
    indexed_viewers = _running_total_by_hash(
        viewers, "_one", [*EXPERIMENT_KEYS, "arm"], "user_id"
    ).select(
        *EXPERIMENT_KEYS,
        (F.col("arm") == "test").alias("is_test"),
        F.col("before").alias("place"),
        "exp_group",
        "user_id",
        "ctr",
    )
    sample_udf = F.arrow_udf(_sample_distinct_positions, ArrayType(LongType()))
    positions = sample_udf(
        random_bits(seed, *EXPERIMENT_KEYS, "replicate", "is_test"),
        "users",
        "sample_size",
    )
    arms = explode_variants(
        "is_test", {arm == "test": {"users": f"{arm}_users"} for arm in ARMS}
    )
    requests = sizes.filter(F.col("sample_size") > 0).withColumn(
        "replicate", explode_range(1, replicates)
    )
    draws = (
        repartition_by_keys(requests, *EXPERIMENT_KEYS, "replicate")
        .select("*", arms)
        .select(
            *EXPERIMENT_KEYS,
            "replicate",
            "is_test",
            F.posexplode(positions).alias("draw", "place"),
        )
    )
    # Spark estimates the size of draws from the unexploded requests, so it would broadcast them whenever
    # indexed_viewers is large. Hint a sort-merge join instead; broadcasting a small indexed_viewers takes precedence.
    return (
        draws.hint("merge")
        .join(
            broadcast_if_small(indexed_viewers), [*EXPERIMENT_KEYS, "is_test", "place"]
        )
        .withColumns({"draw": F.col("draw") + 1, "is_control": ~F.col("is_test")})
        .drop("place")
    )


def weighted_sample(
    df: DataFrame, key: str, weight: str, size: int, seed: int
) -> DataFrame:
    """Draw ``size`` rows with replacement, with probability proportional to an integer weight.

    ``key`` must be unique. Each row covers an interval of the cumulative weight range, and each
    ``draw`` is a uniform point in that range. The range is split into equal segments, within which points
    are matched to intervals by sorting, so a row with a third of the weight spans a third of the tasks.
    """
    cumulative_df = materialize(
        _running_total_by_hash(df.filter(F.col(weight) > 0), weight, (), key)
    )
    total_weight = cumulative_df.agg(F.max("total")).first()[0] or 1
    segment_length = F.lit(
        total_weight // (PIECES_PER_TASK * parallelism(df.sparkSession)) + 1
    )

    def get_segment(point: Column) -> Column:
        return integer_divide(point, segment_length)

    start = F.col("before")
    intervals = cumulative_df.select(
        F.explode(
            F.sequence(get_segment(start), get_segment(start + F.col(weight) - 1))
        ).alias("segment"),
        start.alias("point"),
        F.struct(*df.columns).alias("owner"),
    )
    point = random_bits(seed, "id") % total_weight
    draws = df.sparkSession.range(1, size + 1).select(
        get_segment(point).alias("segment"),
        point.alias("point"),
        F.col("id").alias("draw"),
    )
    forward_fill_window = (
        Window.partitionBy("segment")
        .orderBy("point", F.col("draw").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(intervals, draws)
        .withColumn(
            "owner", F.last("owner", ignorenulls=True).over(forward_fill_window)
        )
        .filter(F.col("draw").isNotNull() & F.col("owner").isNotNull())
        .select("draw", "owner.*")
    )
