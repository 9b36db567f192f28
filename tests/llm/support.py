"""Builders for small test corpora, and reference implementations of the operators."""

import random
import string

import duckdb
from pyspark.sql import functions as F

from feedlens.operators.frames import create_local_df
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id other group block rank row found size copies target draw seed score label shard words line ids start length"
    " offset sequence_id kept component_id lang_pred predicted weight vector fingerprint _salt _piece"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "12345 ...",
    "ÀÉÎ İß ſ 雲 🙂",
    "a\x00b\x1cc\xa0d\u2028e",
    "x" * 20_000,
]


def make_documents_df(spark, texts, langs=None, sources=None, ids=None):
    nulls = [None] * len(texts)
    records = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        langs or nulls,
        sources or nulls,
    )
    return create_local_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)


def make_embeddings_df(spark, vectors, ids=None):
    embeddings = [
        None if vector is None else [None if x is None else float(x) for x in vector]
        for vector in vectors
    ]
    records = zip(range(len(embeddings)) if ids is None else ids, embeddings)
    return create_local_df(
        spark, records, "vec_id long, embedding array<float>"
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("unrelated") for name in CONFLICTING_COLUMNS})


def generate_random_words(count, seed, alphabet=string.ascii_lowercase):
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 12))) for _ in range(count)]


def reference_connected_components(ids, edges):
    parent = {node: node for node in ids}

    def find(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in ids}


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(df.toArrow(), connection.sql(sql).to_arrow_table())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
