"""Latent semantic analysis and cosine similarity search for short passages.

The latent space is the randomised SVD (Halko, Martinsson and Tropp, 2011) of a TF-IDF matrix with one row
per passage and one column per hashed term. That matrix is never materialised. Each task computes partial
sums whose size is independent of the input size, and Spark aggregates them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linktide.llm.batches import (
    matrix_to_list_array,
    positions_in_group,
    configure_workers,
    splitmix64,
    group_offsets,
)
from linktide.llm.words import Words

PASSAGE_WORDS = 8
TERM_HASH_BITS = 15
NUM_TERM_BUCKETS = 1 << TERM_HASH_BITS
LATENT_DIMENSIONS = 64
OVERSAMPLING = 8

_PADDING_TERM = NUM_TERM_BUCKETS
_SCORES_PER_BLOCK = 1 << 20
_PASSAGE_BATCH_SIZE = 1 << 11


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings: one row of latent coordinates per term, scaled by its passage-level IDF."""

    term_vectors: np.ndarray

    def embed(self, passages: np.ndarray) -> np.ndarray:
        """Embed each row of term IDs as a unit vector."""
        return _normalize_vectors(_project(passages, self.term_vectors))


class CosineIndex:
    """Exact brute-force cosine similarity index over unit vectors. Queries are scored in blocks."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors

    def search(
        self, queries: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the query and vector indices of pairs with a similarity of at least ``min_cosine``."""
        for block_rows in _split_into_blocks(
            np.arange(len(queries)), len(self._vectors)
        ):
            query_idx, vector_idx = np.nonzero(
                queries[block_rows] @ self._vectors.T >= min_cosine
            )
            if len(vector_idx):
                yield block_rows[query_idx], vector_idx


def to_term_ids(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes >> (32 - TERM_HASH_BITS)).astype(np.int32)


def fit_latent_space(
    corpora: Sequence[DataFrame], rank: int = LATENT_DIMENSIONS, seed: int = 0
) -> LatentSpace:
    """Fit a latent space on passages from the ``text`` column, in two passes over each corpus.

    Every corpus gets the same total weight, so that a small one influences the space as much as a large
    one. The other columns only seed the random test matrix. Coordinates are divided by the singular
    values; otherwise the few components that only separate languages would make all passages look similar.
    """
    spark = corpora[0].sparkSession
    configure_workers(spark)
    width = rank + OVERSAMPLING
    weights, idf, range_sample = _sample_range(corpora, width, seed)
    # Cholesky QR avoids copying the tall matrix, and the noise in the sample keeps it well conditioned.
    r_inverse = np.linalg.inv(np.linalg.cholesky(range_sample.T @ range_sample)).T
    range_sample *= idf[:, None]
    basis = (range_sample @ r_inverse).astype(np.float32)
    broadcast_basis = spark.sparkContext.broadcast(basis)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((width, width))
        for batch in batches:
            projected = _project(
                _split_passages(batch["text"])[0], broadcast_basis.value
            )
            gram_matrix += projected.T @ projected
        yield pa.record_batch(
            {"row": np.arange(width), "values": matrix_to_list_array(gram_matrix)}
        )

    partials = [
        corpus.select("text").mapInArrow(
            compute_partial_gram, "row bigint, values array<double>"
        )
        for corpus in corpora
    ]
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.tensordot(weights, _sum_partial_matrices(partials, width, width), 1)
    )
    broadcast_basis.unpersist()
    eigenvalues = np.maximum(eigenvalues[-rank:], 0)
    eigenvectors = eigenvectors[:, -rank:]
    singular_values = np.sqrt(eigenvalues + 1e-2 * (eigenvalues.mean() or 1))
    return LatentSpace((basis @ (eigenvectors / singular_values)).astype(np.float32))


def _sample_range(
    corpora: Sequence[DataFrame], width: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Return each corpus's weight, each term's IDF, and random linear combinations of the weighted passages."""
    sketches = _sum_partial_matrices(
        [_sketch(corpus, width, seed) for corpus in corpora],
        NUM_TERM_BUCKETS + 1,
        width + 1,
    )
    passage_counts = sketches[:, _PADDING_TERM, width]
    weights = 1 / np.maximum(passage_counts, 1)
    idf = np.log1p((1 + passage_counts.sum()) / (1 + sketches[:, :, width].sum(axis=0)))
    idf[_PADDING_TERM] = 0
    range_sample = np.einsum(
        "c,t,ctw->tw", np.sqrt(weights), idf, sketches[:, :, :width]
    )
    del sketches
    # Add a little noise so the basis stays full rank and no term vector is zero when there are few passages.
    range_sample += np.random.default_rng(seed).normal(
        0, 1e-3 * (range_sample.std() or 1), range_sample.shape
    )
    return weights, idf, range_sample


def _sketch(corpus: DataFrame, width: int, seed: int) -> DataFrame:
    """Multiply each partition's term counts by a sparse random sign matrix.

    An extra column counts the passages containing each term. In the padding term's row, it holds the
    total number of passages.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((NUM_TERM_BUCKETS + 1, width + 1), np.int64)
        for batch in batches:
            passages, passage_counts = _split_passages(batch["text"])
            random_bits = (
                splitmix64(
                    np.repeat(batch["seed"].to_numpy(), passage_counts)
                    + positions_in_group(passage_counts)
                )
                >> 1
            ).view(np.int64)
            flat_idx = passages * (width + 1) + ((random_bits >> 1) % width)[:, None]
            np.add.at(
                sketch.reshape(-1),
                flat_idx.ravel(),
                np.repeat(2 * (random_bits & 1) - 1, PASSAGE_WORDS),
            )
            passages.sort(axis=1)
            passage_freq = np.bincount(
                passages[np.diff(passages, axis=1, prepend=-1) != 0],
                minlength=NUM_TERM_BUCKETS + 1,
            )
            passage_freq[_PADDING_TERM] = len(passages)
            sketch[:, width] += passage_freq
        seen_terms = np.flatnonzero(sketch[:, width])
        yield pa.record_batch(
            {"row": seen_terms, "values": matrix_to_list_array(sketch[seen_terms])}
        )

    seeded = corpus.select(F.xxhash64("*", F.lit(seed)).alias("seed"), "text")
    return seeded.mapInArrow(sketch_partition, "row bigint, values array<bigint>")


def _sum_partial_matrices(
    partials: Sequence[DataFrame], height: int, width: int
) -> np.ndarray:
    """Aggregate each DataFrame of partial ``(row, values)`` sums into a dense matrix on the driver."""
    combined = reduce(
        DataFrame.union,
        (df.withColumn("matrix", F.lit(index)) for index, df in enumerate(partials)),
    )
    sums = F.expr(
        f"array({', '.join(f'sum(values[{column}])' for column in range(width))})"
    )
    rows = combined.groupBy("matrix", "row").agg(sums.alias("values")).toArrow()
    dense_matrices = np.zeros((len(partials), height, width))
    for batch in rows.to_batches():
        values = batch["values"].flatten().to_numpy().reshape(-1, width)
        dense_matrices[batch["matrix"].to_numpy(), batch["row"].to_numpy()] = values
    return dense_matrices


def _split_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return consecutive passages of term IDs, padding each text's last one, and the passage count per text."""
    words = Words(texts.to_pylist())
    passage_counts = -(-words.sizes // PASSAGE_WORDS)
    passages = np.full(passage_counts.sum() * PASSAGE_WORDS, _PADDING_TERM, np.int32)
    padding_offsets = np.repeat(
        group_offsets(passage_counts) * PASSAGE_WORDS - group_offsets(words.sizes),
        words.sizes,
    )
    passages[np.arange(len(padding_offsets)) + padding_offsets] = to_term_ids(
        words.hashes()
    )
    return passages.reshape(-1, PASSAGE_WORDS), passage_counts


def _project(passages: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(passages), term_vectors.shape[1]), np.float32)
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        rows = slice(start, start + _PASSAGE_BATCH_SIZE)
        for term_ids in passages[rows].T:
            vectors[rows] += term_vectors.take(term_ids, axis=0)
    return vectors


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 / np.maximum(norms, 1e-30))[:, None]


def _split_into_blocks(rows: np.ndarray, scores_per_row: int) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) * scores_per_row // _SCORES_PER_BLOCK)
