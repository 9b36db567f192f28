"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

All data is stored under the shared directory configured by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import CHECKPOINT_DIR_KEY, get_local_scratch_dir


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Configuring it is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
        or get_local_scratch_dir(spark)
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
