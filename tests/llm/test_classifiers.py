"""Held-out accuracy tests for the language and toxicity models. Languages and toxic words are synthetic."""

import random
import tracemalloc
import zlib
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from feedlens.llm import language, queries, toxicity
from feedlens.llm.training import held_out, sample_balanced
from feedlens.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import rows

ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoklmrst", "cc": "абвгдежзи"}
VOCABULARIES = {
    lang: generate_random_words(500, 0, alphabet)
    for lang, alphabet in ALPHABETS.items()
}
TOXIC_WORDS = ["zorblat", "quuxface", "grimwald", "snerk"]


def generate_text(lang, num_words, rng):
    return " ".join(rng.choices(VOCABULARIES[lang], k=num_words))


def test_holdout_split_selects_one_fifth_by_id_checksum(spark):
    ids = range(-20, 80)
    actual = rows(
        make_documents_df(spark, [""] * 101, ids=[*ids, None]), "doc_id", held_out()
    )
    assert actual == [
        *[(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in ids],
        (None, False),
    ]


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    documents = spark.range(3_000).select(
        F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")
    )
    labels = documents.select(
        "doc_id", F.when(F.col("doc_id") < 20, "rare").otherwise("usual").alias("label")
    )
    sample = sample_balanced(documents, labels, 200, seed=0)
    assert rows(sample.groupBy("label").count()) == [("rare", 20), ("usual", 180)]
    resampled = sample_balanced(
        documents.union(documents).repartition(5), labels.union(labels), 200, seed=0
    )
    assert resampled.collect() == sample.collect()


@pytest.fixture(scope="module")
def multilingual(spark):
    rng = random.Random(0)
    langs = rng.choices(list(ALPHABETS), (6, 3, 1), k=400)
    documents = make_documents_df(
        spark, [generate_text(lang, rng.randint(3, 80), rng) for lang in langs], langs
    )
    return documents, language.fit(
        with_conflicting_columns(documents).where(~held_out()), landmarks=60
    )


def test_predicts_language_of_held_out_documents(multilingual):
    documents, model = multilingual
    predictions = language.predict_language(documents.where(held_out()), model).join(
        documents, "doc_id"
    )
    assert (
        predictions.count() > 60
        and predictions.where("lang_pred != lang OR score < 0.3 OR score > 1").isEmpty()
    )


def test_language_prediction_handles_edge_case_long_and_duplicate_rows(
    spark, multilingual
):
    rng, (_, model) = random.Random(1), multilingual
    mixed_text = (
        generate_text("aa", 20, rng) * 2_000 + " " + generate_text("cc", 2_000, rng)
    )
    texts = [
        None,
        "",
        "12 ?! ½",
        mixed_text,
        mixed_text,
        "雲が空を流れて、遠くの山に静かな雨が降り始めた",
        generate_text("bb", 30, rng),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[0, 1, 2, 3, 3, 4, None])
    )
    actual = rows(language.predict_language(documents, model))
    assert actual[:3] == [(doc_id, "und", 0) for doc_id in range(3)]
    assert actual[3] == actual[4] and (actual[3][1], actual[6][1]) == ("cc", "bb")
    identified = language.filter_identified(documents, model)
    assert (identified.dtypes, rows(identified, "doc_id")) == (
        documents.dtypes,
        [(3,), (3,), (None,)],
    )


def test_language_is_undetermined_without_labels(spark):
    documents = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert set(
        rows(
            language.predict_language(documents, language.fit(documents)),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}


def test_model_matches_kernel_ridge_regression_when_every_text_is_a_landmark(spark):
    rng, langs = random.Random(2), list(ALPHABETS) * 8
    train_texts, test_texts = (
        [generate_text(lang, 6, rng) for lang in split_langs]
        for split_langs in (langs, langs[:6])
    )

    def extract_ngram_set(text):
        padded = f"    {text}    "
        return {
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - 4)
        }

    def compute_kernel(texts):
        train_ngrams = [extract_ngram_set(text) for text in train_texts]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in train_ngrams]
                for a in map(extract_ngram_set, texts)
            ]
        )

    expected_scores = compute_kernel(test_texts) @ np.linalg.solve(
        compute_kernel(train_texts) + 0.1 * np.eye(24), np.tile(np.eye(3), (8, 1))
    )
    actual = rows(
        language.predict_language(
            make_documents_df(spark, test_texts),
            language.fit(make_documents_df(spark, train_texts, langs)),
        )
    )
    assert [lang for _, lang, _ in actual] == [
        langs[index] for index in expected_scores.argmax(axis=1)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=0.005
    )


def plain_spectrum(text):
    lowered = pc.utf8_lower(text or "").as_py()
    padded = "".join(
        char if char.isalpha() or not char.isascii() else " "
        for char in f"    {lowered}    "
    )
    hashes = set()
    for start in range(len(padded) - 4):
        rolling_hash = 1
        for char in padded[start : start + 4]:
            rolling_hash = (
                (rolling_hash ^ rolling_hash >> 15 ^ ord(char))
                * int(language.HASH_MULTIPLIER)
                % 2**32
            )
            hashes.add(rolling_hash >> 32 - language.NGRAM_HASH_BITS)
    return sorted(hashes)


@pytest.mark.parametrize("at_once", [3, 50, language.CHARACTERS_AT_ONCE])
def test_ngram_extraction_is_independent_of_chunk_size(at_once):
    texts = [
        generate_text("cc", 40, random.Random(3)),
        *[text or "" for text in EDGE_CASE_TEXTS],
        "one",
        "one",
    ]
    with mock.patch.object(language, "CHARACTERS_AT_ONCE", at_once):
        hashes, sizes = language.extract_ngrams(pa.array(texts), 4)
    assert [part.tolist() for part in np.split(hashes, np.cumsum(sizes)[:-1])] == list(
        map(plain_spectrum, texts)
    )


def test_scores_count_each_known_ngram_once_for_edge_case_and_duplicate_texts(
    spark, multilingual
):
    rng, (_, model) = random.Random(4), multilingual
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generate_text(lang, 30, rng)} xyzzy" for lang in ALPHABETS],
    ] * 2
    expected = []
    for index, text in enumerate(texts):
        ngrams = plain_spectrum(text)
        scores = (
            model.weights[np.isin(model.grams, ngrams)].sum(axis=0, dtype=float)
            / len(ngrams) ** 0.5
        ).round(6)
        prediction = model.languages[scores.argmax()], scores.max().clip(0, 1)
        expected.append(
            (
                index // 2,
                *(prediction if any(map(str.isalpha, text or "")) else ("und", 0)),
            )
        )
    documents = make_documents_df(
        spark, texts, ids=[index // 2 for index in range(len(texts))]
    )
    assert rows(language.predict_language(documents, model)) == sorted(expected)


def test_scoring_does_not_allocate_dense_document_ngram_matrix(multilingual):
    rng, (documents, model) = random.Random(5), multilingual
    with mock.patch.object(language, "computed") as mock_computed:
        language._prediction_column(documents, model)
    predict, _ = mock_computed.call_args.args
    batch = pa.array([generate_text(lang, 5, rng) for lang in list(ALPHABETS) * 340])
    predictions = predict(iter([batch[:1], batch]))
    next(predictions)
    tracemalloc.start()
    try:
        assert len(next(predictions)) == len(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 200 * batch.nbytes


def inject_toxic_words(text, rng):
    words = text.split()
    for _ in range(1 + len(words) // 40):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def make_labels_df(spark, toxic_flags):
    return create_local_df(spark, enumerate(toxic_flags), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def moderated(spark):
    rng = random.Random(3)
    toxic_flags = [int(rng.random() < 0.2) for _ in range(800)]
    texts = [generate_text("aa", rng.randint(5, 150), rng) for _ in toxic_flags]
    documents = make_documents_df(
        spark,
        [
            inject_toxic_words(text, rng) if is_toxic else text
            for text, is_toxic in zip(texts, toxic_flags)
        ],
    )
    labels = make_labels_df(spark, [*toxic_flags[:-1], None, 1])
    return (
        documents,
        labels,
        toxicity.fit(with_conflicting_columns(documents), labels.where(~held_out())),
    )


def test_toxicity_model_is_sparse_deterministic_and_accurate_on_held_out_documents(
    moderated,
):
    documents, labels, model = moderated
    predictions = toxicity.score(documents.where(held_out()), model).join(
        labels, "doc_id"
    )
    assert (
        predictions.count() > 120 and predictions.where("predicted != toxic").isEmpty()
    )
    assert 0 < len(model.weights) < 500
    retrained = toxicity.fit(documents.repartition(7), labels.where(~held_out()))
    assert (retrained.features.tolist(), retrained.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )


def test_toxicity_scoring_handles_edge_case_long_and_duplicate_rows(spark, moderated):
    rng, (*_, model) = random.Random(4), moderated
    texts = ["You “ZORBLAT”, you snerk!"] * 2 + [
        generate_text("aa", 100_000, rng),
        *EDGE_CASE_TEXTS,
    ]
    documents = with_conflicting_columns(
        make_documents_df(
            spark, texts, ids=[0, 0, None, *range(1, 1 + len(EDGE_CASE_TEXTS))]
        )
    )
    actual = rows(toxicity.score(documents, model))
    assert [predicted for *_, predicted in actual] == [1, 1] + [0] * (len(texts) - 2)
    assert (
        all(0 <= score <= 1 for _, score, _ in actual)
        and actual[2][1] == actual[3][1] == actual[4][1]
    )
    non_toxic = toxicity.filter_non_toxic(documents, model)
    assert (non_toxic.dtypes, non_toxic.count()) == (documents.dtypes, len(texts) - 2)


def test_detects_toxicity_spread_across_very_long_text(spark, moderated):
    rng, (*_, model) = random.Random(5), moderated
    documents = make_documents_df(
        spark,
        [
            inject_toxic_words(generate_text("aa", num_words, rng), rng)
            for num_words in (2_000, 50_000)
        ],
    )
    assert rows(toxicity.score(documents, model), "predicted") == [(1,), (1,)]


def test_word_order_is_learned_from_skip_grams(spark):
    rng = random.Random(6)
    toxic_flags = [index % 2 for index in range(1_200)]
    word_pairs = [
        ("rot", "you") if is_toxic else ("you", "rot") for is_toxic in toxic_flags
    ]
    texts = [
        f"{generate_text('aa', 4, rng)} {a} {generate_text('aa', 1, rng)} {b} {generate_text('aa', 4, rng)}"
        for a, b in word_pairs
    ]
    documents = make_documents_df(spark, texts)
    labels = make_labels_df(spark, toxic_flags)
    predictions = toxicity.score(
        documents.where(held_out()), toxicity.fit(documents, labels.where(~held_out()))
    )
    assert predictions.join(labels, "doc_id").where("predicted != toxic").count() <= 2


def test_predicts_non_toxic_without_labels(spark):
    documents = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = toxicity.fit(
        documents, make_labels_df(spark, []), method=toxicity.Ftrl(epochs=1)
    )
    assert set(rows(toxicity.score(documents, model), "predicted")) == {(0,)}


def test_standard_queries_are_accurate_on_held_out_documents(spark, realistic_tables):
    languages = queries.predicted_languages(spark, realistic_tables)
    scores = queries.toxicity_scores(spark, realistic_tables)
    assert "Exchange" not in get_executed_plan(languages) + get_executed_plan(scores)
    documents, labels = (
        queries.table(spark, realistic_tables, name) for name in ("documents", "labels")
    )
    predictions = languages.where("held_out").join(documents, "doc_id").toPandas()
    assert (predictions.lang_pred == predictions.lang).mean() > 0.98
    predictions = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (
        predictions.predicted == predictions.toxic
    ).mean() > 0.9 and predictions.predicted[predictions.toxic == 1].mean() >= 0.5
