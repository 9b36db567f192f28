"""Generate thousands of random replicates of a per-user table without duplicating its rows.

Users with the same views and likes are interchangeable, so they are aggregated into one cell and
sampled together in each replicate. The number of cells grows far more slowly than the number of
users, and tasks emit only per-replicate sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedlens.functions.columns import sum_columns
from feedlens.functions.hashing import random_bits
from feedlens.lineage import materialize
from feedlens.operators.frames import parallelism

# Takes an RNG and a cell's users, views and likes; returns an array of shape (outputs, replicates).
CellDraw = Callable[[np.random.Generator, int, float, float], np.ndarray]

# Each task emits a full set of replicates, so it needs at least this many cells to justify the overhead.
CELLS_PER_TASK = 100


def count_users_by_cell(units: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``users`` per group and (``views``, ``likes``) pair, and materialize the result."""
    return materialize(
        units.groupBy(*by, "views", "likes").agg(F.count("*").alias("users"))
    )


def replicate_sums(
    cells: DataFrame,
    by: Sequence[str],
    draw: CellDraw,
    outputs: Sequence[str],
    seed: int,
) -> DataFrame:
    """Apply ``draw`` to each cell from ``count_users_by_cell`` and sum per group and 1-based ``replicate``.

    Each cell has its own RNG, seeded by its key, so the result is deterministic regardless of
    partitioning or task retries.
    """
    schema = StructType(
        [cells.schema[name] for name in by]
        + [StructField("replicate", IntegerType())]
        + [StructField(name, DoubleType()) for name in outputs]
    )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group_key, group_cells in batch.groupby(list(by), dropna=False):
                totals = sum(
                    draw(
                        np.random.default_rng(cell.seed),
                        cell.users,
                        float(cell.views),
                        float(cell.likes),
                    )
                    for cell in group_cells.itertuples()
                )
                replicate_ids = np.arange(1, totals.shape[1] + 1, dtype=np.int32)
                yield pd.DataFrame(
                    dict(zip(schema.names, [*group_key, replicate_ids, *totals]))
                )

    num_partitions = min(
        cells.count() // CELLS_PER_TASK + 1, parallelism(cells.sparkSession)
    )
    return (
        cells.withColumn("seed", random_bits(seed, *by, "views", "likes"))
        .repartitionByRange(num_partitions, *by, "seed")
        .sortWithinPartitions(*by)
        .mapInPandas(compute_partial_sums, schema)
        .groupBy(*by, "replicate")
        .agg(*sum_columns(*outputs))
    )
