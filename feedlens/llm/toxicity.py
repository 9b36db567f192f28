"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al. 2013).

Features are hashed unigrams, prefix stems, bigrams and 1-skip bigrams. Each coordinate has its own learning
rate, and L1 regularization keeps nearly all weights at exactly zero. The model is therefore small enough to
broadcast, and scoring needs no shuffle.

In each epoch, every shard of the training sample runs online updates from the broadcast state, scaled as if all
shards saw the same examples (as in CoCoA+; Ma et al. 2015). The state consists of two sums over the examples, so
each example counts once after Spark averages the shard states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import sum_columns
from feedlens.llm.arrays import (
    lengths_to_offsets,
    chunk_by_bytes,
    split_batches,
    sorted_unique,
)
from feedlens.llm.tables import computed
from feedlens.llm.training import NUM_SHARDS, sample_balanced
from feedlens.llm.words import Words, combine_hashes

MAX_BATCH_BYTES = 128 * 1024
ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
UNICODE_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}\x00-\x7F]"
STEM_BYTES = 6

# Unigrams, stems, bigrams and skip-grams use separate hash ranges so that the many rare pairs do not collide with
# informative words. The intercept comes last. A smaller feature value needs more evidence to get a nonzero weight.
HASH_BITS = 22
FEATURE_VALUES = np.float32([1, 1, 0.2, 0.2, 3])
INTERCEPT_INDEX = len(FEATURE_VALUES) - 1 << HASH_BITS
# Beyond this many words, features are downweighted unless they recur, so length alone does not inflate a score.
TYPICAL_WORD_COUNT = 300

STATE_SCHEMA = pa.schema(
    [("feature", pa.int64()), ("z", pa.float64()), ("n", pa.float64())]
)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimizer and its hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the sum of squared gradients.
    The L1 penalty is ``l1 + l1_per_noise * sqrt(n)``, so a frequent word's signal must exceed its gradient noise.
    Each step drops a ``dropout`` fraction of a text's features, so a toxic term gets a weight even if it always
    co-occurs with others. At most ``max_features`` coordinates are kept, which bounds the broadcast size.
    """

    alpha: float = 1.5
    beta: float = 1.0
    l1: float = 1.0
    l1_per_noise: float = 2.0
    l2: float = 0.0
    dropout: float = 0.4
    epochs: int = 6
    max_features: int = 1 << 18

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        noise = np.sqrt(n)
        penalty = self.l1 + self.l1_per_noise * noise
        return (np.minimum(np.maximum(z, -penalty), penalty) - z) / (
            (self.beta + noise) / self.alpha + self.l2
        )

    def learn(
        self, state: pa.Table, examples: Iterable[pa.RecordBatch], seed: int
    ) -> pa.RecordBatch:
        """Run one training pass over a shard and return its contribution to the averaged state.

        The result covers the coordinates already in ``state`` and any others where ``abs(z) > l1 / 2``.
        """
        rng, (state_indices, state_z, state_n) = np.random.default_rng(seed), (
            column.to_numpy() for column in state
        )
        accumulators = np.zeros((INTERCEPT_INDEX + 1, 2), np.float32)
        z, n = accumulators.T
        z[state_indices], n[state_indices] = state_z, state_n
        for batch in split_batches(examples, "text", MAX_BATCH_BYTES):
            indices, values, offsets = features(batch["text"])
            keep_mask = (rng.random(len(indices)) >= self.dropout) | (
                indices == INTERCEPT_INDEX
            )
            indices = indices[keep_mask]
            values = values[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
            for (start, end), label in zip(pairwise(offsets), batch["label"].tolist()):
                idx, x = indices[start:end], values[start:end]
                old_z, old_n = z[idx], n[idx]
                weights = self.weights(old_z, old_n)
                gradient = (_logistic((weights * x).sum()) - label) * x
                n[idx] = new_n = old_n + NUM_SHARDS * gradient * gradient
                z[idx] = (
                    old_z
                    + NUM_SHARDS * gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        retained_indices = sorted_unique(
            np.concatenate(
                [state_indices, np.flatnonzero((z > self.l1 / 2) | (z < -self.l1 / 2))]
            )
        )
        # Round to multiples of 2^-20 so that the contributions sum exactly, regardless of aggregation order.
        contributions = (
            np.rint(accumulators[retained_indices].T.astype(float) / NUM_SHARDS * 2**20)
            / 2**20
        )
        return pa.record_batch([retained_indices, *contributions], schema=STATE_SCHEMA)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model, stored as feature indices and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray


def fit(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 40_000,
    method: Ftrl = Ftrl(),
    seed: int = 0,
) -> ToxicityModel:
    """Train on the full text of up to ``max_rows`` documents, using the ``toxic`` column of ``labels`` as the target.

    Above that limit, sampling favours the minority class. Null labels are skipped, and a document with conflicting
    labels is treated as toxic. A model trained without any labels flags nothing.
    """
    binary_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("label")
    )
    train_df = sample_balanced(documents, binary_labels, max_rows, seed).select(
        "label", "text"
    )
    state = STATE_SCHEMA.empty_table()
    for epoch in range(method.epochs):
        state = _train_epoch(train_df, state, method, seed * method.epochs + epoch)
    indices, z, n = (column.to_numpy() for column in state)
    weights = method.weights(z, n)
    return ToxicityModel(indices[weights != 0], weights[weights != 0])


def _train_epoch(
    train_df: DataFrame, state: pa.Table, method: Ftrl, seed: int
) -> pa.Table:
    state_bc = train_df.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield method.learn(state_bc.value, batches, seed)

    averaged_state = (
        train_df.mapInArrow(train_partition, "feature long, z double, n double")
        .groupBy("feature")
        .agg(*sum_columns("z", "n"))
    )
    return (
        averaged_state.orderBy(F.abs("z").desc(), "feature")
        .limit(method.max_features)
        .toArrow()
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    Text that is null or contains no words is scored from the intercept alone. Other columns are ignored.
    """
    scored_df = documents.select(
        "doc_id", _score_column(documents, model).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_non_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return documents.filter(_score_column(documents, model) < threshold)


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(INTERCEPT_INDEX + 1, np.float32)
        weights[model_bc.value.features] = model_bc.value.weights
        # Lower the intercept slightly so that text with no evidence either way is classified as non-toxic.
        weights[INTERCEPT_INDEX] -= 1e-3
        for texts in batches:
            margins = np.zeros(len(texts))
            for chunk in chunk_by_bytes(texts, MAX_BATCH_BYTES):
                indices, values, offsets = features(texts[chunk])
                margins[chunk] = np.add.reduceat(
                    weights[indices] * values, offsets[:-1], dtype=float
                )
            yield pa.array(_logistic(margins))

    return computed(predict, "double")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract a sparse feature vector for each text, returned in CSR form as (indices, values, row offsets)."""
    words = Words(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, UNICODE_SEPARATOR_PATTERN, " ")
        ),
        ASCII_SEPARATORS,
    )
    hashes = words.hashes()
    row_keys = np.arange(len(texts) + 1) << 32
    word_row_keys = np.repeat(row_keys[:-1], words.counts)
    feature_groups = [
        (word_row_keys, hashes),
        (word_row_keys, words.hashes(STEM_BYTES)),
    ]
    for distance in (1, 2):
        pair_starts = np.flatnonzero(
            word_row_keys[:-distance] == word_row_keys[distance:]
        )
        feature_groups.append(
            (
                word_row_keys[pair_starts],
                combine_hashes(hashes[pair_starts], hashes[pair_starts + distance]),
            )
        )
    shift = np.uint64(64 - HASH_BITS)
    keys = [
        group_row_keys | group_id << HASH_BITS | (group_hashes >> shift).view(np.int64)
        for group_id, (group_row_keys, group_hashes) in enumerate(feature_groups)
    ]
    unique_keys, counts = np.unique(
        np.concatenate([*keys, row_keys[:-1] | INTERCEPT_INDEX]), return_counts=True
    )
    indices = unique_keys & 0xFFFFFFFF
    offsets = np.searchsorted(unique_keys, row_keys)
    length_scale = np.repeat(
        TYPICAL_WORD_COUNT / (words.counts + TYPICAL_WORD_COUNT), np.diff(offsets)
    )
    values = FEATURE_VALUES[indices >> HASH_BITS] * (counts * length_scale).clip(
        np.sqrt(length_scale), 1
    ).astype(np.float32)
    values[offsets[1:] - 1] = FEATURE_VALUES[-1]
    return indices, values, offsets


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
