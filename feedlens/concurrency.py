"""Concurrent execution of independent job steps."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 8


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run the steps concurrently so that small Spark jobs share the cluster, and return the results in order.

    Steps inherit the caller's job group and scheduler pool. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
