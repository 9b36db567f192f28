"""Language identification with a string kernel (based on Ionescu, Popescu and Cahill 2014).

The kernel of two texts is the number of distinct character n-grams they share, up to length ``max_n``,
divided by the geometric mean of their n-gram counts. One-vs-rest kernel ridge regression is solved for each
language in the span of a small set of landmark texts (the Nyström method). Executors accumulate the normal
equations, whose size depends on the number of landmarks rather than the number of documents.

The kernel is a product of presence matrices, so the product of the landmark matrix and the coefficients is
precomputed. Scoring a text then reduces to summing the weights of its n-grams, and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    flatten_list_array,
    matrix_to_list_array,
    chunk_by_bytes,
    split_batches,
    sorted_unique,
)
from feedlens.llm.tables import computed
from feedlens.llm.training import sample_balanced

UNDETERMINED = "und"

NGRAM_HASH_BITS = 22
BATCH_ROWS = 1024
SCORING_BATCH_BYTES = 64 * 1024
TRAINING_BATCH_BYTES = 512 * 1024
CHARACTERS_AT_ONCE = 128 * 1024
NGRAM_BLOCK_SIZE = 8192
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Map ASCII digits and punctuation to spaces, since they carry little language signal.
LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has one row per n-gram hash in ``grams`` (at most 2^22) and one column per language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray
    max_n: int


class _Landmarks:
    """A bit-packed presence matrix of ``grams`` by landmarks, with kernel normalization factors in ``scales``."""

    def __init__(self, hashes: np.ndarray, ngram_counts: np.ndarray) -> None:
        self.grams, ngram_indices = np.unique(hashes, return_inverse=True)
        self.scales = ngram_counts**-0.5
        landmark_indices = np.repeat(np.arange(len(ngram_counts)), ngram_counts)
        self.bits = np.zeros((len(self.grams), -(-len(ngram_counts) // 8)), np.uint8)
        np.add.at(
            self.bits,
            (ngram_indices, landmark_indices // 8),
            (128 >> landmark_indices % 8).astype(np.uint8),
        )

    def presence(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=len(self.scales))

    def scaled_blocks(self) -> Iterator[np.ndarray]:
        return (
            self.presence(block) * self.scales
            for block in _ngram_block_slices(len(self.grams))
        )


def _ngram_block_slices(grams: int) -> list[slice]:
    return [
        slice(start, start + NGRAM_BLOCK_SIZE)
        for start in range(0, grams, NGRAM_BLOCK_SIZE)
    ]


def fit(
    labelled_df: DataFrame,
    max_rows: int = 8000,
    landmarks: int = 256,
    max_n: int = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` of a language-balanced sample of at most ``max_rows`` documents.

    Rows with a null ``doc_id`` or ``lang`` are skipped. If none remain, the model predicts ``und`` for every text.
    Use a few dozen ``landmarks`` per language.
    """
    labels_df = labelled_df.select(
        "doc_id", F.col("lang").cast("string").alias("label")
    )
    sample_df = sample_balanced(labelled_df, labels_df, max_rows, seed)
    languages = tuple(
        sorted(row.label for row in sample_df.select("label").distinct().collect())
    )
    if not languages:
        return LanguageModel(
            (UNDETERMINED,), np.zeros(0, np.int32), np.zeros((0, 1), np.float32), max_n
        )

    basis = _Landmarks(
        *_collect_landmark_ngrams(
            sample_df.orderBy("turn", "draw").limit(landmarks), max_n
        )
    )
    landmark_kernel = sum(block.T @ block for block in basis.scaled_blocks())
    normal_matrix, rhs = np.hsplit(
        _build_normal_equations(sample_df, languages, basis, max_n), [len(basis.scales)]
    )
    coefficients = np.linalg.lstsq(
        normal_matrix + ridge * landmark_kernel, rhs, rcond=1e-10
    )[0]
    weights = np.vstack([block @ coefficients for block in basis.scaled_blocks()])
    return LanguageModel(languages, basis.grams, weights.astype(np.float32), max_n)


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` for its full text, and regression ``score`` clipped to [0, 1].

    Null texts and texts without letters get ``und`` and a score of 0. Ties go to the language that sorts first.
    Texts in a script unseen during training score low. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _prediction_column(documents, model).alias("found")
    ).select("doc_id", "found.*")


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.1
) -> DataFrame:
    """Return the rows, unchanged, whose text contains letters and scores at least ``min_score`` for a known language."""
    scored_df = documents.select(
        F.struct("*").alias("row"), _prediction_column(documents, model).alias("found")
    )
    is_identified = (F.col("found.lang_pred") != UNDETERMINED) & (
        F.col("found.score") >= min_score
    )
    return scored_df.filter(is_identified).select("row.*")


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.value
        ngram_index = _build_ngram_index(model.grams)
        languages = pa.array(model.languages)
        for texts in batches:
            scores = np.zeros((len(texts), len(languages)))
            for chunk in chunk_by_bytes(texts, SCORING_BATCH_BYTES, BATCH_ROWS):
                # Round off floating-point noise caused by machine-dependent summation order.
                scores[chunk] = _compute_language_scores(
                    texts[chunk], model, ngram_index
                ).round(6)
            has_letters = pc.match_substring_regex(texts, r"\p{L}")
            top_language = pc.if_else(
                has_letters, languages.take(scores.argmax(axis=1)), UNDETERMINED
            )
            top_score = pc.if_else(has_letters, scores.max(axis=1).clip(0, 1), 0.0)
            yield pa.StructArray.from_arrays(
                [top_language, top_score], ["lang_pred", "score"]
            )

    return computed(predict_batches, "lang_pred string, score double")


def _compute_language_scores(
    texts: pa.Array, model: LanguageModel, ngram_index: np.ndarray
) -> np.ndarray:
    """Return the normalized sum of in-vocabulary n-gram weights for each text and language."""
    if not len(model.grams):
        return np.zeros((len(texts), len(model.languages)))
    hashes, ngram_counts = extract_ngrams(texts, model.max_n)
    vocab_ids = ngram_index.take(hashes)
    # Out-of-vocabulary n-grams index the last row of weights, but the mask zeroes their contribution.
    vocab_mask = (vocab_ids > 0).astype(np.float64)
    weights = model.weights.take(vocab_ids - 1, axis=0)
    weight_sums = [
        vocab_mask[start:end] @ weights[start:end]
        for start, end in pairwise(lengths_to_offsets(ngram_counts).tolist())
    ]
    return ngram_counts[:, None] ** -0.5 * weight_sums


def extract_ngrams(texts: pa.Array, max_n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes, concatenated in input order, and the count per text."""
    padding = b" " * max_n
    padded_texts = [
        (padding + text).translate(LETTERS_ONLY).decode()
        for text in pc.utf8_lower(texts).cast("binary").tolist()
    ]
    code_points = np.frombuffer(
        "".join([*padded_texts, padding.decode()]).encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets([len(text) for text in padded_texts])
    ngrams_by_text: dict[int, np.ndarray] = {}
    for chunk_start in range(0, offsets[-1], CHARACTERS_AT_ONCE):
        hashes = _hash_ngrams(
            code_points[chunk_start : chunk_start + CHARACTERS_AT_ONCE + max_n], max_n
        )
        for text_index, (start, end) in enumerate(
            pairwise((offsets - chunk_start).clip(0, CHARACTERS_AT_ONCE).tolist())
        ):
            if start < end:
                grams = sorted_unique(hashes[:, start:end])
                ngrams_by_text[text_index] = (
                    sorted_unique(np.concatenate([ngrams_by_text[text_index], grams]))
                    if text_index in ngrams_by_text
                    else grams
                )
    return np.concatenate(list(ngrams_by_text.values()), dtype=np.int32), np.array(
        [len(grams) for grams in ngrams_by_text.values()]
    )


def _hash_ngrams(code_points: np.ndarray, max_n: int) -> np.ndarray:
    """Return n-gram hashes with one row per length and one column per start position, excluding the last ``max_n``."""
    hashes = np.empty((max_n, len(code_points) - max_n), np.uint32)
    running_hash = np.uint32(1)
    for offset, row in enumerate(hashes):
        running_hash = np.multiply(
            running_hash ^ (running_hash >> 15) ^ code_points[offset : offset - max_n],
            HASH_MULTIPLIER,
            out=row,
        )
    hashes >>= 32 - NGRAM_HASH_BITS
    return hashes


def _build_ngram_index(grams: np.ndarray) -> np.ndarray:
    """Build a lookup table from each hash to its 1-based position in ``grams``, or 0 if absent."""
    ngram_index = np.zeros(1 << NGRAM_HASH_BITS, np.int32)
    ngram_index[grams] = np.arange(1, len(grams) + 1)
    return ngram_index


def _build_presence_matrix(
    texts: pa.Array, ngram_index: np.ndarray, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a binary matrix of texts by observed vocabulary n-grams, those n-grams' indices, and per-text scales."""
    hashes, ngram_counts = extract_ngrams(texts, max_n)
    vocab_ids = ngram_index[hashes]
    is_observed = np.zeros(vocab_ids.max() + 1, bool)
    is_observed[vocab_ids] = is_observed[0] = True
    column_indices = np.cumsum(is_observed) - 1
    presence = np.zeros((len(ngram_counts), column_indices[-1] + 1), np.float32)
    presence[
        np.repeat(np.arange(len(ngram_counts)), ngram_counts), column_indices[vocab_ids]
    ] = 1
    return (
        presence[:, 1:],
        np.flatnonzero(is_observed[1:]),
        ngram_counts[:, None] ** -0.5,
    )


def _collect_landmark_ngrams(
    landmarks: DataFrame, max_n: int
) -> tuple[np.ndarray, np.ndarray]:
    def extract_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", TRAINING_BATCH_BYTES, BATCH_ROWS):
            yield pa.record_batch(
                {"grams": build_list_array(*extract_ngrams(batch["text"], max_n))}
            )

    return flatten_list_array(
        landmarks.select("text")
        .mapInArrow(extract_batch_ngrams, "grams array<int>")
        .toArrow()["grams"]
    )


def _build_normal_equations(
    sample_df: DataFrame, languages: tuple[str, ...], basis: _Landmarks, max_n: int
) -> np.ndarray:
    """Return the augmented matrix [K'K | K'Y] for the sample-by-landmark kernel K and one-hot targets Y."""
    broadcast_basis = sample_df.sparkSession.sparkContext.broadcast(basis)
    shape = len(basis.scales), len(basis.scales) + len(languages)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = broadcast_basis.value
        sums = np.zeros(shape)
        ngram_index = _build_ngram_index(basis.grams)
        for batch in split_batches(
            batches, "text", TRAINING_BATCH_BYTES, BATCH_ROWS // 4
        ):
            presence, ngram_rows, scales = _build_presence_matrix(
                batch["text"], ngram_index, max_n
            )
            overlap_counts = sum(
                presence[:, block] @ basis.presence(ngram_rows[block])
                for block in _ngram_block_slices(len(ngram_rows))
            )
            kernel = scales * overlap_counts * basis.scales
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            sums += kernel.T @ np.hstack(
                [kernel, label_indices[:, None] == np.arange(len(languages))]
            )
        yield pa.record_batch({"sums": matrix_to_list_array(sums.reshape(1, -1))})

    partition_sums, _ = flatten_list_array(
        sample_df.select("label", "text")
        .mapInArrow(aggregate_partition, "sums array<double>")
        .toArrow()["sums"]
    )
    return partition_sums.reshape(-1, *shape).sum(axis=0)
