"""Test both near-duplicate operators and their shared steps against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlens.llm import minhash, projections, queries, queries_sql
from feedlens.llm.components import connected_components
from feedlens.llm.minhash import MinHash
from feedlens.llm.projections import RandomProjections
from feedlens.llm.tables import with_global_rank, assign_tiles, with_aggregates
from feedlens.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    make_embeddings_df,
    generate_random_words,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import rows, settings

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_connected_components_handles_chains_stars_and_degenerate_edges(spark):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(-5, 50)],
        (7, 7),
        (3, 999),
    ]
    components_df = connected_components(
        create_local_df(
            spark, [*edges, (2000, None), (2001, 2001)], "id long, other long"
        )
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert rows(components_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_skewed_key_is_spread_across_partitions(unhelpful_spark):
    with settings(
        unhelpful_spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        skewed_df = unhelpful_spark.range(30_000).withColumn(
            "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
        )
        sizes_df = with_aggregates(skewed_df, ["key"], "id", F.count("*").alias("size"))
        assert rows(sizes_df.groupBy("size").count()) == [(1, 15_000), (15_000, 15_000)]
        assert (
            max(
                count
                for _, count in rows(sizes_df.groupBy(F.spark_partition_id()).count())
            )
            < 4_500
        )
        ranks = rows(with_global_rank(skewed_df, "key", "id"), "key", "id", "rank")
        assert [rank for *_, rank in ranks] == list(range(30_000))


def test_tiles_cover_each_pair_with_an_unsettled_row_exactly_once(spark):
    members_df = spark.range(90).withColumns(
        {"group": F.col("id") % 2, "settled": F.col("id") >= 30}
    )
    tiles_df = (
        assign_tiles(members_df, F.lit(1), 8)
        .groupBy("group", "low", "high")
        .agg(F.collect_list(F.array("id", "block")))
    )
    pair_counts = Counter(
        (a, b)
        for _, low, high, tile_members in rows(tiles_df)
        for (a, block_a), (b, block_b) in combinations(sorted(tile_members), 2)
        if sorted([block_a, block_b]) == [low, high]
    )
    assert pair_counts == Counter(
        (a, b) for a, b in combinations(range(90), 2) if a < 30 and a % 2 == b % 2
    )


def shingles(text, length):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def reference_jaccard_clusters(texts, length):
    shingle_sets = [shingles(text, length) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def mutate_words(words, num_edits, seed):
    rng, words = random.Random(seed), list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@pytest.mark.parametrize(
    "block_weight", [minhash.BLOCK_WEIGHT, 6_000], ids=["one block", "many blocks"]
)
def test_minhash_clusters_match_brute_force(spark, block_weight):
    base, unseen_base, passage, long_doc = (
        generate_random_words(count, seed)
        for seed, count in enumerate((120, 120, 80, 400))
    )
    texts = [" ".join(base)] * 20 + [
        " ".join(base).upper(),
        "\n".join(base),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
    ]
    texts += [mutate_words(base, 1 + seed % 4, seed) for seed in range(60)]
    texts += [mutate_words(unseen_base, 1 + seed % 3, seed) for seed in range(100, 160)]
    texts += [
        " ".join(passage + generate_random_words(5 + seed % 40, seed))
        for seed in range(200, 260)
    ]
    texts += [" ".join(long_doc[start : start + 100]) for start in range(0, 300, 10)]
    random.Random(0).shuffle(texts)
    clusters_df = minhash.find_near_duplicates(
        make_documents_df(spark, texts), MinHash(block_weight=block_weight)
    )
    assert rows(clusters_df) == reference_jaccard_clusters(texts, 5)


def test_jaccard_threshold_is_exact_and_uses_full_text(spark):
    words = generate_random_words(104, 1)
    long_doc = generate_random_words(60_000, 2)
    texts = [
        " ".join(part)
        for part in (
            words,
            words[:84],
            words[21:],
            long_doc,
            long_doc[100:],
            long_doc[:30_000] + words,
        )
    ]
    actual = rows(minhash.find_near_duplicates(make_documents_df(spark, texts)))
    assert actual == reference_jaccard_clusters(texts, 5)
    assert [row[2] for row in actual] == [0, 0, 2, 3, 3, 5]


def test_circulant_signatures_estimate_jaccard_similarity():
    method = MinHash(words=1, bands=200)
    words = [f"w{i}" for i in range(400)]
    initial, shifted = method.permutations()
    assert (shifted[1, :-1] == shifted[0, 1:]).all() and (
        shifted[-1, 1:] == shifted[0, :-1]
    ).all()
    shingle_sets = method.shingle_sets(
        pa.array([" ".join(words[:300]), " ".join(words[100:])])
    )
    signature_a, signature_b = (
        minhash.compute_signature(shingle_set, initial, shifted)
        for shingle_set in shingle_sets
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(0.5, abs=0.05)


def test_minhash_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    texts = ["a b", "a b", "a b", "a b", "c", None, None]
    ids = [4, 4, 9, None, 5, 6, 7]
    documents_df = with_conflicting_columns(make_documents_df(spark, texts, ids=ids))
    actual = rows(
        minhash.find_near_duplicates(documents_df), "doc_id", "component_id", "kept"
    )
    assert actual == [(4, 4, True)] * 2 + [
        (5, 5, True),
        (6, 6, True),
        (7, 7, True),
        (9, 4, False),
        (None, None, True),
    ]
    deduplicated_df = minhash.drop_near_duplicates(documents_df)
    assert (deduplicated_df.dtypes, rows(deduplicated_df, "doc_id")) == (
        documents_df.dtypes,
        [(4,), (5,), (6,), (7,), (None,)],
    )


def reference_cosine_clusters(vectors):
    unit_vectors = np.float32(vectors).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(degree), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(1))
    ]


def rotate_vector(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize(
    "method",
    [RandomProjections(), RandomProjections(window=16, block_rows=50)],
    ids=["standard", "narrow"],
)
def test_projection_clusters_match_brute_force(spark, method):
    rng = np.random.default_rng(0)
    vectors = list(rng.normal(size=(600, 24)))
    vectors += [rotate_vector(vector, 0.9501, rng) * 7 for vector in vectors[:100]]
    vectors += [rotate_vector(vector, 0.9499, rng) for vector in vectors[100:200]]
    vectors += [vectors[200]] * 50 + [
        rotate_vector(vectors[200], 0.999, rng) for _ in range(400)
    ]
    vectors += [rotate_vector(vectors[200], 0.947, rng) for _ in range(10)]
    vectors += [rotate_vector(vectors[201], 0.972, rng) for _ in range(150)] * 2
    for _ in range(20):
        vectors.append(rotate_vector(vectors[-1], 0.96, rng))
    vectors = rng.permutation(vectors)
    assert rows(
        projections.near_duplicates(make_embeddings_df(spark, vectors), method)
    ) == reference_cosine_clusters(vectors)


def test_projections_handle_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, None],
        [np.nan, 1],
        [np.nan, 1],
        [np.inf, 1],
        [np.inf, 1],
    ]
    vectors = [
        [1, 0, 0],
        [1, 0, 0],
        [3e38],
        [1e-44, 0],
        [1, 0, 0],
        [-1, 0],
        *invalid_vectors,
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, vectors, [1, 1, 2, 3, None, 4, *range(10, 20)])
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 20), None)]
    assert rows(projections.near_duplicates(embeddings_df)) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(minhash.find_near_duplicates(make_documents_df(spark, []))) == []
    assert rows(projections.near_duplicates(make_embeddings_df(spark, []))) == []


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.document_duplicates, queries_sql.DOCUMENT_DUPLICATES),
        (queries.embedding_duplicates, queries_sql.EMBEDDING_DUPLICATES),
    ],
    ids=["documents", "embeddings"],
)
def test_standard_queries_match_sql(spark, realistic_tables, query, sql):
    assert_matches_sql(query(spark, realistic_tables), sql, realistic_tables)
