"""Test inner-product search against brute-force scoring of every pair."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import queries, queries_sql, search
from tests.llm.support import (
    assert_matches_sql,
    make_embeddings_df,
    with_conflicting_columns,
)
from tests.support import rows


def brute_force_top_k(vectors, query_stride, k):
    quantized = np.floor(256 * np.float32(vectors).astype(float)).astype(int)
    expected = []
    for query_id in range(0, len(quantized), query_stride):
        scores = (quantized @ quantized[query_id]).tolist()
        ranked = sorted(
            (-score, candidate_id)
            for candidate_id, score in enumerate(scores)
            if candidate_id != query_id
        )
        expected += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(ranked[:k], 1)
        ]
    return expected


def run_top_k_search(embeddings_df, query_stride=1, k=5, **options):
    quantized_df = search.quantize(embeddings_df)
    return rows(
        search.top_inner_products(
            quantized_df.filter(F.col("vec_id") % query_stride == 0),
            quantized_df,
            k,
            **options,
        )
    )


@pytest.mark.parametrize(
    "block_cells", [search.BLOCK_CELLS, 12 * 60], ids=["one block", "many blocks"]
)
def test_pruned_search_matches_brute_force(spark, block_cells):
    rng = np.random.default_rng(0)
    varied_vectors = (
        rng.normal(size=(500, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(0, 1, (500, 1))
    )
    tied_vectors = rng.integers(-1, 2, (200, 12)) / 256
    vectors = rng.permutation(
        [
            *varied_vectors,
            *tied_vectors,
            *[varied_vectors[0] * 3] * 150,
            *np.zeros((30, 12)),
        ]
    )
    assert run_top_k_search(
        make_embeddings_df(spark, vectors), 7, block_cells=block_cells
    ) == brute_force_top_k(vectors, 7, 5)


def test_pruning_skips_most_full_inner_products():
    rng = np.random.default_rng(1)
    vectors = (300 * rng.normal(size=(5_000, 32)) * 0.8 ** np.arange(32)).astype(int)
    table = pa.table(
        {
            "vec_id": range(5_000),
            "vector": vectors.tolist(),
            "norm": np.linalg.norm(vectors, axis=1),
        }
    )
    query_block, candidate_block = (
        search._VectorBlock(part, np.eye(32)[:, :8]) for part in (table[:100], table)
    )
    with mock.patch.object(search, "_products", wraps=search._products) as products_spy:
        assert (
            search._search_block(
                query_block, candidate_block, np.full(100, -np.inf), 5
            ).num_rows
            == 500
        )
    assert (
        sum(len(call.args[1]) for call in products_spy.call_args_list)
        < 0.02 * 100 * 5_000
    )


def test_skips_invalid_vectors_and_pads_short_vectors(spark):
    vectors = [
        [1, 1],
        [1, 1],
        [-0.001],
        [],
        None,
        [1, None],
        [np.nan, 1],
        [-np.inf, 1],
        [9, 9],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [-50, -50, 1, 2, 0, 50, 100, 150, None])
    )
    assert run_top_k_search(embeddings_df, 50) == [(-50, 1, 2, 0), (-50, 2, 1, -256)]
    assert (
        run_top_k_search(embeddings_df.limit(0))
        == run_top_k_search(embeddings_df.filter("vec_id = 1"))
        == []
    )


def test_large_scores_are_exact_and_saturate_on_overflow(spark):
    embeddings_df = make_embeddings_df(
        spark, [[2.0**22, 1 / 256], [2.0**22, 1 / 256], [2.0**40, 0], [-(2.0**40), 0]]
    )
    assert run_top_k_search(embeddings_df, 50) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 3, 1 - 2**63),
    ]


def test_standard_query_matches_sql(spark, realistic_tables):
    assert_matches_sql(
        queries.nearest_vectors(spark, realistic_tables),
        queries_sql.NEAREST_VECTORS,
        realistic_tables,
    )
