"""Test source mixing against a reference water-filling algorithm that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from feedlens.llm import mixing, queries
from feedlens.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import rows


def compute_water_filling_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, budget = {}, Fraction(3, 2) * sum(sizes.values())
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_follows_targets(allocation_df):
    allocations = allocation_df.collect()
    sizes, sampled_sizes = Counter(), Counter()
    for row in allocations:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = compute_water_filling_targets(sizes)
    for row in allocations:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken == row.copies * row.size and row.copies <= 2
        assert abs(row.copies * row.source_size - row.target) <= row.source_size
    for source, target in targets.items():
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in allocations if row.source == source) / 2
        )


@pytest.mark.parametrize("session", ["spark", "unhelpful_spark"])
def test_sources_reach_capped_targets(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    sources = rng.choices(
        ["big", "B", "a", "", None, "～", "🙂"], (40, 1, 3, 8, 5, 20, 2), k=600
    )
    texts = ["word " * rng.randint(0, 200) for _ in sources]
    documents_df = make_documents_df(
        spark,
        [*texts, *EDGE_CASE_TEXTS, None],
        sources=[*sources, *["odd"] * len(EDGE_CASE_TEXTS), "mute"],
    )
    sizes_df = mixing.document_sizes(with_conflicting_columns(documents_df))
    plan = queries.plan_default_mixture(sizes_df)
    allocation_df = mixing.allocate_documents(sizes_df, plan)
    assert_follows_targets(allocation_df)
    assert [size for _, size in rows(allocation_df, "doc_id", "size")][600:] == [
        0,
        0,
        0,
        1,
        2,
        5,
        1,
        1,
        0,
    ]

    mixed_df = mixing.apply_mixture(
        with_conflicting_columns(documents_df.repartition(5)), plan
    )
    assert mixed_df.dtypes == with_conflicting_columns(documents_df).dtypes
    assert rows(mixed_df.groupBy("doc_id").count()) == rows(
        allocation_df.filter("copies > 0"), "doc_id", "copies"
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    documents_df = make_documents_df(spark, ["one two"] * 100, sources=["a"] * 100)
    weights_df = create_local_df(spark, [("a", 1.0)], "source string, weight double")

    def sample_doc_ids(num_partitions, seed):
        sizes_df = mixing.document_sizes(documents_df.repartition(num_partitions))
        return rows(
            mixing.apply_mixture(
                documents_df,
                mixing.plan_mixture(sizes_df, weights_df, volume=0.3, seed=seed),
            ),
            "doc_id",
        )

    baseline = sample_doc_ids(1, 0)
    assert len(baseline) == 30 and baseline == sample_doc_ids(7, 0) != sample_doc_ids(
        1, 1
    )


@pytest.mark.parametrize("volume", [0.002, 0.5, 0.998])
def test_samples_documents_in_hash_order(spark, volume):
    rng = random.Random(1)
    records = [
        (n, f"s{min(rng.randrange(60), 40)}", rng.choice([0, 1, 30, 900]))
        for n in range(3000)
    ]
    sizes_df = create_local_df(spark, records, "doc_id long, source string, size long")
    weights_df = sizes_df.groupBy("source").agg(F.sum("size").alias("weight"))
    allocation_df = mixing.allocate_documents(
        sizes_df, mixing.plan_mixture(sizes_df, weights_df, volume=volume, seed=3)
    )
    cumulative_sizes = Counter()
    for row in allocation_df.orderBy(F.xxhash64(F.lit(3), "doc_id")).collect():
        assert row.copies == (cumulative_sizes[row.source] + row.size / 2 < row.target)
        cumulative_sizes[row.source] += row.size


def test_handles_missing_weights_duplicate_rows_and_budget_above_caps(spark):
    documents_df = make_documents_df(
        spark, ["a b"] * 4, sources=["in", "in", "in", "out"], ids=[1, 1, None, 2]
    )
    sizes_df = mixing.document_sizes(documents_df)
    weights_df = create_local_df(spark, [("in", 1.0)], "source string, weight double")
    allocation_df = mixing.allocate_documents(
        sizes_df, mixing.plan_mixture(sizes_df, weights_df, volume=10, max_epochs=3)
    )
    assert rows(allocation_df, "doc_id", "target", "taken") == [
        (1, 18, 6),
        (1, 18, 6),
        (2, 0, 0),
        (None, 18, 6),
    ]


def test_standard_query_matches_targets(spark, realistic_tables):
    assert_follows_targets(queries.source_mixture(spark, realistic_tables))
