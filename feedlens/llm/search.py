"""Exact top-k inner product search with pruning (based on FEXIPRO; Li et al. 2017).

Candidates are sorted by descending norm and split into blocks. Searching the highest-norm block first gives each
query a score threshold. The query is then sent only to blocks whose maximum norm can reach that threshold.

Within a block, vectors are projected onto the top singular vectors, which account for most of an inner product.
By Cauchy-Schwarz, the remainder is at most the product of the two residual norms. Exact integer inner products
are computed only for pairs whose upper bound reaches the threshold.

Neither side is broadcast: a task holds one block of queries and one of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.lineage import materialize
from feedlens.llm.arrays import list_array_to_matrix
from feedlens.llm.tables import with_global_rank, integer_divide
from feedlens.llm.vectors import all_finite, dot
from feedlens.operators.frames import (
    explode_range,
    create_local_df,
    repartition_by_keys,
)
from feedlens.operators.joins import join_lookup

BLOCK_CELLS = 1 << 20
EXPLAINED_ENERGY_RATIO = 0.8
QUERY_BATCH_SIZE = 512
CANDIDATE_BATCH_SIZE = 1024
# Bounds are widened by this fraction of the product of the two norms, far more than any rounding error.
BOUND_TOLERANCE = 1e-9
INT64_INFO = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with floor(``scale`` * x) for each x in ``embedding``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(F.isnotnull("vec_id") & all_finite("embedding")).select(
        "vec_id", vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a non-null ``vec_id`` and an integer ``vector``, as produced by ``quantize``. A query never
    matches its own id, and ties are broken by ascending id. Shorter vectors are zero-padded, duplicate ids keep
    only their minimum vector, and scores that overflow 64 bits are clamped. An empty input yields no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries, candidates = _materialize_with_norms(queries), _materialize_with_norms(
        candidates
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, candidates)
    ]
    (query_count, candidate_count), dims = zip(*shapes)
    if not (query_count and candidate_count):
        return create_local_df(
            queries.sparkSession, [], "query_id long, rank int, vec_id long, score long"
        )
    dim = max(*dims, 1)
    block_rows = max(block_cells // dim, k + 1)
    num_query_blocks = -(-query_count // block_rows)
    num_blocks = -(-candidate_count // block_rows)
    basis_bc = queries.sparkSession.sparkContext.broadcast(
        _top_singular_vectors(candidates, dim)
    )

    def search(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            thresholds = query_table["floor"].to_numpy()
            return _search_block(
                _VectorBlock(query_table, basis_bc.value),
                _VectorBlock(candidate_table, basis_bc.value),
                thresholds,
                k,
            )

        tile_keys = ["query_block", "block"]
        query_df = query_df.withColumn(
            "query_block", F.pmod(F.hash("vec_id"), F.lit(num_query_blocks))
        )
        candidate_df = candidate_df.withColumn(
            "query_block", explode_range(0, num_query_blocks - 1)
        )
        cogrouped = (
            repartition_by_keys(query_df, *tile_keys)
            .groupBy(*tile_keys)
            .cogroup(repartition_by_keys(candidate_df, *tile_keys).groupBy(*tile_keys))
        )
        return cogrouped.applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )

    block = integer_divide(F.col("rank"), block_rows).cast("int")
    blocked_candidates = (
        with_global_rank(candidates, F.desc("norm"), "vec_id")
        .withColumn("block", block)
        .drop("rank")
    )
    no_threshold = F.lit(float("-inf"))
    matches = search(
        queries.withColumns({"floor": no_threshold, "block": explode_range(0, 0)}),
        blocked_candidates.filter("block = 0"),
    )
    if num_blocks > 1:
        matches = materialize(matches)
        kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
        thresholds = matches.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
        queries_with_threshold = queries.join(thresholds, "vec_id", "left").withColumn(
            "floor", F.coalesce("floor", no_threshold)
        )
        max_norms = blocked_candidates.groupBy("block").agg(
            F.max("norm").alias("longest")
        )
        query_block_pairs = join_lookup(
            queries_with_threshold.withColumn(
                "block", explode_range(1, num_blocks - 1)
            ),
            max_norms,
            ["block"],
            max_rows=num_blocks,
        )
        query_block_pairs = query_block_pairs.filter(
            F.col("norm") * F.col("longest") * (1 + BOUND_TOLERANCE) >= F.col("floor")
        )
        matches = matches.union(
            search(query_block_pairs, blocked_candidates.filter("block > 0"))
        )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _materialize_with_norms(vectors: DataFrame) -> DataFrame:
    deduplicated = vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("vector").alias("vector")
    )
    return materialize(deduplicated.withColumn("norm", F.sqrt(dot("vector", "vector"))))


def _top_singular_vectors(candidates: DataFrame, dim: int) -> np.ndarray:
    """Return the top right singular vectors as columns, computed from the Gram matrix of all candidates.

    Keeps enough vectors to account for ``EXPLAINED_ENERGY_RATIO`` of the total energy.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (
            list_array_to_matrix(batch["vector"], dim).astype(float)
            for batch in batches
        )
        gram = sum((matrix.T @ matrix for matrix in matrices), np.zeros((dim, dim)))
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch({"cell": flat_indices, "value": gram.flat[flat_indices]})

    sums = (
        candidates.select("vector")
        .mapInArrow(compute_partial_gram, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    gram, (flat_indices, values) = np.zeros((dim, dim)), sums.toArrow().columns
    gram.flat[flat_indices.to_numpy()] = values.to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    num_components = (
        np.searchsorted(
            np.cumsum(eigenvalues[::-1]), EXPLAINED_ENERGY_RATIO * eigenvalues.sum()
        )
        + 1
    )
    return np.ascontiguousarray(eigenvectors[:, ::-1][:, :num_components])


class _VectorBlock:
    """A block of vectors. The inner product of two ``bounds`` rows is an upper bound on that of their vectors."""

    def __init__(self, table: pa.Table, basis: np.ndarray) -> None:
        self.ids = table["vec_id"].to_numpy()
        self.norms = table["norm"].to_numpy()
        self.vectors = list_array_to_matrix(table["vector"], len(basis)).astype(
            np.int64
        )
        projected = self.vectors @ basis
        residual_norms = np.linalg.norm(self.vectors - projected @ basis.T, axis=1)
        self.bounds = np.column_stack(
            [projected, residual_norms, self.norms * BOUND_TOLERANCE**0.5]
        )


def _search_block(
    queries: _VectorBlock, candidates: _VectorBlock, thresholds: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates among those scoring at or above its threshold."""
    norm_order = np.argsort(-candidates.norms)
    thresholds = thresholds.copy()
    results = [np.zeros((3, 0), np.int64)]
    for query_start in range(0, len(thresholds), QUERY_BATCH_SIZE):
        active = np.arange(
            query_start, min(query_start + QUERY_BATCH_SIZE, len(thresholds))
        )
        top_k = results[0]
        # Start with small chunks, because nothing can be pruned until a query has a threshold.
        start, chunk_size = 0, 2 * k
        while start < len(norm_order) and len(active):
            chunk = norm_order[start : start + chunk_size]
            active = active[
                queries.norms[active]
                * candidates.norms[chunk[0]]
                * (1 + BOUND_TOLERANCE)
                >= thresholds[active]
            ]
            rows, columns = np.nonzero(
                queries.bounds[active] @ candidates.bounds[chunk].T
                >= thresholds[active, None]
            )
            rows, columns = active[rows], chunk[columns]
            scored = np.array(
                [
                    rows,
                    candidates.ids[columns],
                    _products(queries, rows, candidates, columns),
                ]
            )
            is_eligible = (scored[2] >= thresholds[rows]) & (
                scored[1] != queries.ids[rows]
            )
            top_k = _keep_top_k(
                np.hstack([top_k, scored[:, is_eligible]]), thresholds, k
            )
            start = start + chunk_size
            chunk_size = min(2 * chunk_size, CANDIDATE_BATCH_SIZE)
        results.append(top_k)
    rows, ids, scores = np.hstack(results)
    return pa.table({"query_id": queries.ids[rows], "vec_id": ids, "score": scores})


def _products(
    queries: _VectorBlock,
    rows: np.ndarray,
    candidates: _VectorBlock,
    columns: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(rows), np.int64)
    for chunk in np.array_split(
        np.arange(len(rows)), len(rows) * queries.vectors.shape[1] // BLOCK_CELLS + 1
    ):
        scores[chunk] = np.einsum(
            "ij,ij->i", queries.vectors[rows[chunk]], candidates.vectors[columns[chunk]]
        )
    for overflow_idx in np.flatnonzero(
        queries.norms[rows] * candidates.norms[columns] > INT64_INFO.max / 2
    ):
        exact_score = queries.vectors[rows[overflow_idx]].astype(
            object
        ) @ candidates.vectors[columns[overflow_idx]].astype(object)
        scores[overflow_idx] = max(-INT64_INFO.max, min(exact_score, INT64_INFO.max))
    return scores


def _keep_top_k(scored: np.ndarray, thresholds: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` (query, id, score) columns of ``scored`` for each query.

    Updates ``thresholds`` in place to the k-th score for queries with at least ``k`` matches.
    """
    scored = scored[:, np.lexsort((scored[1], -scored[2], scored[0]))]
    rank = np.arange(scored.shape[1]) - np.searchsorted(scored[0], scored[0])
    thresholds[scored[0, rank == k - 1]] = scored[2, rank == k - 1]
    return scored[:, rank < k]
