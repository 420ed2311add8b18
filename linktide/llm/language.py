"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each word is modelled as drawn either from one language's character n-gram distribution or from a uniform
background that accounts for unknown scripts. Expectation-maximisation estimates a document's mixing
proportions, and a language is selected only if it raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linktide.llm.batches import (
    batch_udf,
    to_list_array,
    configure_workers,
    group_offsets,
)
from linktide.llm.documents import select_texts, sanitize_text
from linktide.llm.words import LETTERS, Words
from linktide.plans.staging import stage

UNDETERMINED = "und"
NGRAM_HASH_BITS = 16
NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
MAX_LANGUAGES = 1_000
LANGUAGE_PENALTY = 12.0
MIN_SCORE = 0.25

_MAX_NGRAM_ORDER = 3
_SMOOTHING = 0.01
_EM_ITERATIONS = 12
_MIN_LIKELIHOOD = 1e-5
_NGRAM_HASH_MULTIPLIER = 0x9E3779B1
_PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against the uniform background, per language and hashed n-gram."""

    languages: tuple[str, ...]
    evidence: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = LANGUAGE_PENALTY) -> DataFrame:
        """Return ``(doc_id, lang, score, mixture)`` for every row of ``docs``, based only on its full text.

        ``mixture`` lists the selected languages by descending share of the words, and ``lang`` is the top
        one. Each additional language must raise the log-likelihood by more than ``penalty`` plus half the
        log of the word count. ``score`` is the top language's share times the probability that no
        unselected language explains the text better. Ties are broken by language name.

        The result is ``und`` with a score of 0 if the text is null or has no letters, or if the model has
        no languages. IDs are passed through unchanged.
        """
        prediction = self.verdict(docs.sparkSession, F.col("text"), penalty)
        return (
            select_texts(docs)
            .select("doc_id", prediction.alias("verdict"))
            .select("doc_id", "verdict.*")
        )

    def verdict(
        self, spark: SparkSession, text: Column, penalty: float = LANGUAGE_PENALTY
    ) -> Column:
        """Return the prediction columns of :meth:`identify` as a single struct column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        infer_udf = batch_udf(
            spark,
            lambda texts: broadcast_model.value.infer(texts.to_pylist(), penalty),
            _PREDICTION_SCHEMA,
        )
        return infer_udf(F.when(_has_letter(text), text).otherwise(""))

    def infer(
        self, texts: list[str], penalty: float = LANGUAGE_PENALTY
    ) -> pa.StructArray:
        """Predict the languages of a batch of texts."""
        words = Words(texts, LETTERS)
        shares = np.zeros((len(texts), len(self.languages) + 1))
        scores = np.zeros(len(texts))
        if self.languages and len(words.starts):
            has_words = words.sizes > 0
            log_ratios = self._word_evidence(words)
            shares[has_words, 1:], scores[has_words] = _select_languages(
                log_ratios, words.sizes[has_words], penalty
            )
        labels = pa.array([UNDETERMINED, *self.languages])
        order = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        is_selected = sorted_shares > 0
        mixture = pa.StructArray.from_arrays(
            [labels.take(order[is_selected]), sorted_shares[is_selected]],
            ["lang", "share"],
        )
        columns = [
            labels.take(order[:, 0]),
            scores,
            to_list_array(mixture, is_selected.sum(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "mixture"])

    def _word_evidence(self, words: Words) -> np.ndarray:
        """Return log-likelihood ratios with one row per language and one column per word.

        N-gram orders are averaged because they cover the same letters.
        """
        buckets_by_order = _hash_ngrams(words.codes)
        letter_log_ratios = (
            sum(table.take(buckets) for buckets in buckets_by_order)
            for table in self.evidence
        )
        return (
            np.stack(
                [np.add.reduceat(row, words.starts - 1) for row in letter_log_ratios]
            )
            / _MAX_NGRAM_ORDER
        )


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a model on the n-gram counts of all ``(text, lang)`` rows, including duplicates.

    Rows without letters, and rows whose language is null or ``und``, are ignored. The model takes 256 KB
    per language, so more than ``MAX_LANGUAGES`` distinct labels is treated as a mistake and raises ``ValueError``.
    """
    configure_workers(docs.sparkSession)
    labelled = docs.select(
        docs["lang"].cast("string").alias("lang"),
        sanitize_text(docs["text"]).alias("text"),
    )
    labelled = labelled.filter(
        (F.col("lang") != UNDETERMINED) & _has_letter(F.col("text"))
    )
    counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    entry = F.struct(
        F.col("gram").cast("int").alias("gram"),
        F.col("count").cast("float").alias("count"),
    )
    profiles = stage(counts.groupBy("lang").agg(F.collect_list(entry).alias("grams")))
    if profiles.count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {profiles.count} different values; at most {MAX_LANGUAGES} can be learned"
        )
    table = (
        profiles.rows.select("lang", "grams.gram", "grams.count")
        .toArrow()
        .sort_by("lang")
    )
    profiles.discard()
    log_ratios = np.full(
        (len(table), NUM_NGRAM_BUCKETS + 1), np.log(_SMOOTHING), np.float32
    )
    for row, buckets, counts in zip(log_ratios, table["gram"], table["count"]):
        counts = counts.values.to_numpy().astype(np.float64)
        row[buckets.values.to_numpy()] = np.log(
            _SMOOTHING + (1 - _SMOOTHING) * NUM_NGRAM_BUCKETS * counts / counts.sum()
        )
    log_ratios[:, 0] = 0
    return LanguageModel(tuple(table["lang"].to_pylist()), log_ratios)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the documents that contain letters and score at least ``min_score``, preserving all columns.

    If the model has no languages, scoring is skipped and only texts without letters are dropped.
    """
    text = sanitize_text(docs["text"])
    with_letters = docs.filter(_has_letter(text))
    return (
        with_letters.filter(
            model.verdict(docs.sparkSession, text)["score"] >= min_score
        )
        if model.languages
        else with_letters
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(NUM_NGRAM_BUCKETS + 1, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang)).to_pylist()
            for buckets in _hash_ngrams(Words(texts, LETTERS).codes):
                counts_by_lang[lang.as_py()] += np.bincount(
                    buckets, minlength=NUM_NGRAM_BUCKETS + 1
                )
    for lang, counts in counts_by_lang.items():
        ngram_ids = 1 + np.flatnonzero(counts[1:])
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(ngram_ids)),
                "gram": ngram_ids,
                "count": counts[ngram_ids],
            }
        )


def _hash_ngrams(codes: np.ndarray) -> list[np.ndarray]:
    """Return the unigram, bigram and trigram hash buckets for every position except the first and last.

    The bigram includes the next character, and the trigram both neighbours. Bucket 0 is reserved for
    word separators.
    """
    is_letter = codes[1:-1] != 0
    hashes, buckets_by_order = np.uint32(0), []
    for shifted_codes in (codes[1:-1], codes[2:], codes[:-2]):
        hashes = (hashes + shifted_codes + 1) * _NGRAM_HASH_MULTIPLIER
        buckets_by_order.append(
            (((hashes >> (32 - NGRAM_HASH_BITS)) + 1) * is_letter).astype(np.intp)
        )
    return buckets_by_order


def _select_languages(
    log_ratios: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language shares (zero for unselected languages) and its score.

    Greedy forward selection starts with the most likely single language. The others are added in order of
    their shares in the full mixture, as long as the log-likelihood gain exceeds the penalty.
    """
    num_languages = len(log_ratios)
    text_log_ratios = np.add.reduceat(
        log_ratios, group_offsets(word_counts), axis=1, dtype=np.float64
    )
    likelihoods = np.vstack([log_ratios, np.zeros_like(log_ratios[:1])])
    likelihoods = np.exp(
        np.maximum(
            likelihoods - likelihoods.max(axis=0), np.float32(np.log(_MIN_LIKELIHOOD))
        )
    )
    proportions, full_loglik = _fit_proportions(likelihoods, word_counts)
    proportions[text_log_ratios.argmax(axis=0), np.arange(len(word_counts))] = np.inf
    candidate_order = np.vstack(
        [
            np.full(len(word_counts), num_languages),
            np.argsort(-proportions[:num_languages], axis=0, kind="stable"),
        ]
    )

    min_gain = penalty + np.log(word_counts) / 2
    shares = np.zeros((num_languages, len(word_counts)))
    best_loglik = np.full(len(word_counts), -np.inf)
    is_active = np.ones(len(word_counts), bool)
    for num_components in range(2, num_languages + 2):
        active_idx = np.flatnonzero(is_active)
        if not len(active_idx):
            break
        components = candidate_order[:num_components, active_idx]
        word_idx = np.flatnonzero(np.repeat(is_active, word_counts))
        fitted_shares, loglik = _fit_proportions(
            likelihoods[
                np.repeat(components, word_counts[active_idx], axis=1), word_idx
            ],
            word_counts[active_idx],
        )
        is_accepted = loglik - best_loglik[active_idx] > min_gain[active_idx]
        shares[components[1:, is_accepted], active_idx[is_accepted]] = fitted_shares[
            1:, is_accepted
        ]
        best_loglik[active_idx[is_accepted]] = loglik[is_accepted]
        is_active[active_idx] = is_accepted & (
            full_loglik[active_idx] - loglik > min_gain[active_idx]
        )
    odds = np.exp(text_log_ratios - text_log_ratios.max(axis=0))
    confidence = (odds * (shares > 0)).sum(axis=0) / odds.sum(axis=0)
    return shares.T, np.minimum(shares.max(axis=0) * confidence, 1)


def _fit_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised expectation-maximisation and return each text's mixing proportions and log-likelihood."""
    offsets = group_offsets(word_counts)
    joint = likelihoods / len(likelihoods)
    for _ in range(_EM_ITERATIONS):
        joint *= 1 / joint.sum(axis=0)
        proportions = np.maximum(
            np.add.reduceat(joint, offsets, axis=1) / word_counts, 1e-12
        )
        joint = np.repeat(proportions.astype(np.float32), word_counts, axis=1)
        joint *= likelihoods
    return proportions, np.add.reduceat(
        np.log(joint.sum(axis=0)), offsets, dtype=np.float64
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")
