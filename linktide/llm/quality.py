"""Document quality classifier using logistic regression over hashed word n-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Each epoch runs online updates on all
shards of the training set in parallel, then averages the per-shard updates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linktide.llm.batches import (
    batch_udf,
    flatten_lists,
    group_indices,
    configure_workers,
    splitmix64,
)
from linktide.llm.documents import ROW_KEY_BYTES, broadcast_if_small, select_texts
from linktide.plans.staging import stage

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS
NGRAM_WORDS = 2

# Preserve case and treat runs of punctuation as tokens, since both are strong quality signals.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_INTERCEPT, _STUTTER, _FIRST_HASHED = range(3)
_EXAMPLES_PER_BATCH = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_examples`` labelled documents are sampled by a hash of their id. Each shard holds about
    ``shard_words`` words. ``alpha`` and ``beta`` control the per-feature learning rate.
    """

    max_examples: int = 100_000
    shard_words: int = 4_000_000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, grad_sums: np.ndarray, grad_squares: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums and the sums of squared gradients."""
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(grad_squares)) / self.alpha + self.l2
        )


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` for every row of ``docs``, where the score is the probability of label 1.

        Scores depend only on the full text; ids are passed through. Null or empty text gets the intercept-only score.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(words: pa.ListArray) -> pa.Array:
            rows, features, values = ngram_features(words)
            return pa.array(
                _logistic(
                    np.bincount(
                        rows, broadcast_weights.value[features] * values, len(words)
                    )
                )
            )

        score = batch_udf(docs.sparkSession, score_batch, "double")(
            _word_hashes(F.col("text"))
        )
        return select_texts(docs).select("doc_id", score.alias("score"))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents that have a ``(doc_id, label)`` row with label 0 or 1.

    Other labels and null ids are ignored. Multiple labels for a document are averaged, and duplicate
    documents count once. With no training examples, every score is 0.5. Shard assignment and ordering
    are hash-based, so the model does not depend on how the input is partitioned.
    """
    spark = docs.sparkSession
    configure_workers(spark)
    targets = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "try_cast(label AS double) AS label"
    )
    targets = (
        targets.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    targets = stage(targets.orderBy(F.xxhash64("doc_id")).limit(config.max_examples))
    examples = select_texts(docs).join(
        broadcast_if_small(targets.rows, targets.count * ROW_KEY_BYTES), "doc_id"
    )
    examples = examples.select(
        F.xxhash64("doc_id", "text_hash").alias("draw"),
        "label",
        _word_hashes(F.col("text")).alias("words"),
    )
    examples = stage(examples.withColumn("size", F.size("words") + 1))
    state = np.zeros((2, NUM_FEATURES))
    if examples.count:
        n_examples, n_words = (
            examples.rows.select("draw", "size")
            .distinct()
            .agg(F.count("*"), F.sum("size"))
            .first()
        )
        n_shards = min(n_examples, math.ceil(n_words / config.shard_words))
        sharded = examples.rows.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        sharded = (
            sharded.repartition(4 * n_shards, "shard")
            .dropDuplicates(["shard", "draw"])
            .persist()
        )
        try:
            for _ in range(config.epochs):
                state = state + _compute_epoch_delta(sharded, state, config) / n_shards
        finally:
            sharded.unpersist()
    examples.discard()
    return QualityModel(config.weights(*state))


def ngram_features(words: pa.ListArray) -> SparseRows:
    """Return each text's L2-normalised hashed n-gram counts, plus an intercept feature.

    N-grams that end in the same word twice share one feature, so the model can learn to penalise repetition.
    """
    hashes, word_counts = flatten_lists(words)
    text_indices = group_indices(word_counts)
    keys = [np.arange(len(word_counts)) << FEATURE_BITS | _INTERCEPT]
    ngrams = np.zeros(len(hashes) + 1, np.uint64)
    for lag in range(min(NGRAM_WORDS, len(hashes))):
        ngrams = splitmix64(ngrams[:-1] + hashes[lag:].astype(np.uint64))
        features = (_FIRST_HASHED + ngrams % (NUM_FEATURES - _FIRST_HASHED)).view(
            np.int64
        )
        if lag:
            features[hashes[lag:] == hashes[lag - 1 : -1]] = _STUTTER
        keys.append(
            (text_indices[lag:] << FEATURE_BITS | features)[
                text_indices[lag:] == text_indices[: len(ngrams)]
            ]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    features = keys & (NUM_FEATURES - 1)
    norms = np.sqrt(np.maximum(np.bincount(rows, counts**2.0) - 1, 1))
    return SparseRows(
        rows, features, np.where(features == _INTERCEPT, 1.0, counts / norms[rows])
    )


def ftrl_update(
    state: np.ndarray, examples: SparseRows, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Apply one FTRL step per example, updating the gradient accumulators in ``state`` in place."""
    sums, squares = state
    row_offsets = np.searchsorted(examples.rows, np.arange(len(labels) + 1))
    for label, start, end in zip(labels, row_offsets, row_offsets[1:]):
        features = examples.features[start:end]
        values = examples.values[start:end]
        old_sums = sums[features]
        old_squares = squares[features]
        weights = config.weights(old_sums, old_squares)
        gradient = (_logistic(weights @ values) - label) * values
        squares[features] = new_squares = old_squares + gradient**2
        sums[features] = (
            old_sums
            + gradient
            - weights * (np.sqrt(new_squares) - np.sqrt(old_squares)) / config.alpha
        )


def _compute_epoch_delta(
    sharded: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of the per-shard state deltas."""
    broadcast_state = sharded.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = broadcast_state.value.copy()
        for batch in shard.sort_by("draw").to_batches(_EXAMPLES_PER_BATCH):
            ftrl_update(
                local_state,
                ngram_features(batch["words"]),
                batch["label"].to_numpy(),
                config,
            )
        delta = local_state - broadcast_state.value
        updated = np.flatnonzero(delta.any(axis=0))
        return pa.table(
            {
                "feature": updated,
                "sums": delta[0, updated],
                "squares": delta[1, updated],
            }
        )

    shard_deltas = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature bigint, sums double, squares double"
    )
    features, *totals = (
        shard_deltas.groupBy("feature").sum("sums", "squares").toArrow().columns
    )
    broadcast_state.unpersist()
    delta = np.zeros_like(state)
    delta[:, features.to_numpy()] = [total.to_numpy() for total in totals]
    return delta


def _word_hashes(text: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), lambda word: F.hash(word)
    )


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
