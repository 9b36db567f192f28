"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014).

Edges are never collected to the driver. The iteration count is logarithmic in the component size, each
step ends in a reliable checkpoint, and joins on high-degree nodes are salted to handle skew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.tables import with_aggregates, with_lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each node in an ``(id, other)`` edge list to its ``component``, the smallest reachable id.

    The smallest id of each component is omitted from the output. Edges are undirected and may contain
    duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    canonical_cols = [
        F.greatest("id", "other").alias("id"),
        F.least("id", "other").alias("other"),
    ]
    edges = materialize(
        raw_edges.filter(F.col("id") != F.col("other"))
        .select(*canonical_cols)
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def with_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component`` by left-joining the output of ``connected_components``. Unmatched rows use their own ``id``."""
    return df.join(components_df, "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("id", "other")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest id among the node and its neighbors."""
    min_neighbors = (
        edges.groupBy("id")
        .agg(F.min("other").alias("lowest"))
        .withColumnRenamed("id", "other")
    )
    return with_lookup(edges, min_neighbors, ["other"], "id").select(
        "id", F.coalesce("lowest", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    source_id = F.when(F.col("other") == F.col("lowest"), F.col("id")).otherwise(
        F.col("other")
    )
    edges_with_min = with_aggregates(
        edges, ["id"], "other", F.min("other").alias("lowest")
    )
    return edges_with_min.select(
        source_id.alias("id"), F.col("lowest").alias("other")
    ).distinct()


def local_connected_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each row's smallest reachable id within one task, given edges between rows ``left[i]`` and ``right[i]``.

    Emitting these ids instead of all pairs limits the task's output to one edge per row.
    """
    nodes, row_to_node = np.unique(ids, return_inverse=True)
    roots = np.arange(len(nodes))
    left = row_to_node[left]
    right = row_to_node[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return nodes[roots[row_to_node]]
