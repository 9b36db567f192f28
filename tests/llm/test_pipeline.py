"""Test the pipeline on a synthetic corpus with injected toxic, junk and duplicate documents."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from feedlens.llm.tables import materialize_table
from feedlens.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import rows

CLEAN = range(200)
ABUSIVE = range(200, 260)
COPIES = range(260, 280)
JUNK = range(280, 284)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    vocabularies = {
        "aa": generate_random_words(400, 0, "aeiklmnst"),
        "bb": generate_random_words(400, 0, "ouyprdgb"),
    }
    langs = rng.choices(list(vocabularies), k=JUNK.stop)
    texts = [
        " ".join(rng.choices(vocabularies[lang], k=rng.randint(60, 200)))
        for lang in langs
    ]
    texts[150] = " ".join(rng.choices(vocabularies[langs[150]], k=30_000))
    for doc_id in ABUSIVE:
        texts[doc_id] += " zorblat snerk"
    for doc_id in COPIES:
        texts[doc_id], langs[doc_id] = (
            texts[doc_id % 10] + " again" * (doc_id % 3),
            langs[doc_id % 10],
        )
    texts[JUNK.start :], langs[100] = [None, "", " \n", "12 + 34"], None
    sources = rng.choices(["web", "books", None], (6, 3, 1), k=len(texts))
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts, langs, sources)
    )
    documents_df.union(documents_df.filter("doc_id = 50")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in ABUSIVE)) for doc_id in range(COPIES.start)]
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_stages(spark, df, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        df = materialize_table(stage(spark, df, data_dir), name)
        yield df


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in rows(df, "doc_id")]


def test_each_stage_drops_only_expected_documents(spark, tables):
    documents_df = spark.read.parquet(f"{tables}/documents.parquet")
    non_toxic_df, language_filtered_df, deduplicated_df, mixed_df, packed_df = (
        run_stages(spark, documents_df, tables)
    )
    assert all(
        df.dtypes == documents_df.dtypes
        for df in (non_toxic_df, language_filtered_df, deduplicated_df, mixed_df)
    )
    assert collect_doc_ids(non_toxic_df) == sorted([*CLEAN, 50, *COPIES, *JUNK])
    assert collect_doc_ids(language_filtered_df) == sorted([*CLEAN, 50, *COPIES])
    assert collect_doc_ids(deduplicated_df) == list(CLEAN)
    assert (
        set(rows(mixed_df)) <= set(rows(deduplicated_df))
        and max(Counter(collect_doc_ids(mixed_df)).values()) == 2
    )
    assert collect_doc_ids(packed_df.filter("start = 0")) == collect_doc_ids(mixed_df)
    assert rows(corpus_pipeline.run(spark, tables)) == rows(packed_df)


def test_all_stages_handle_empty_input(spark, tables):
    documents_df = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert [df.count() for df in run_stages(spark, documents_df, tables)] == [0] * 5
