"""Look up and run standard queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlens.queries import (
    campaigns,
    dashboards,
    engagement,
    experiments,
    forecasting,
    monitoring,
    planning,
    reporting,
    streams,
)
from feedlens.sources.tables import deliver

TOPICS = (
    reporting,
    engagement,
    dashboards,
    experiments,
    planning,
    forecasting,
    campaigns,
    monitoring,
    streams,
)


def standard_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    return {
        name: query
        for module in TOPICS
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a standard query on a table directory, writing the result to ``output`` if provided."""
    queries = standard_queries()
    if name not in queries:
        raise ValueError(
            f"no query is called {name}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, tables)
    return result if output is None else deliver(result, output, name)
