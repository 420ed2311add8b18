import zlib

import numpy as np
import pyarrow as pa
import pytest

from linktide.llm import jobs
from linktide.llm.quality import (
    NUM_FEATURES,
    SparseRows,
    TrainingConfig,
    fit_quality_model,
    ftrl_update,
    ngram_features,
)
from linktide.plans.literals import literal_table
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sorted_rows,
    generate_text,
    write_corpus,
)


def make_labels_df(spark, rows):
    return literal_table(spark, list(rows), "doc_id bigint, label int")


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def example(doc_id: int) -> tuple[str, int]:
    """Return a synthetic text and its quality label. Every third text is deliberately corrupted and labelled 0."""
    words = generate_text(doc_id, 20 + doc_id % 90).split()
    if doc_id % 3:
        return " ".join(words), 1
    return ["### ".join(words), "!! ".join(words).upper(), " ".join(words[:1] * 40)][
        doc_id // 3 % 3
    ], 0


def test_ngram_features_respect_document_boundaries_and_have_unit_norm():
    row_indices, feature_indices, values = ngram_features(
        pa.array([[1, 2, 1, 2], [], [3], [4, 4]], pa.list_(pa.int32()))
    )
    assert np.bincount(row_indices).tolist() == [5, 1, 2, 3]
    assert np.bincount(row_indices, values**2) == pytest.approx([2, 1, 2, 2])
    assert sorted(values[row_indices == 0] * 13**0.5) == pytest.approx(
        [1, 2, 2, 2, 13**0.5]
    )
    assert feature_indices.max() < NUM_FEATURES


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    features = rng.random((50, 4))
    labels = rng.integers(2, size=50)
    config = TrainingConfig(l1=0, l2=0)
    state = np.zeros((2, 4))
    ftrl_update(
        state,
        SparseRows(*np.indices(features.shape).reshape(2, -1), features.ravel()),
        labels,
        config,
    )
    weights, squared_gradient_sum = np.zeros((2, 4))
    for row, label in zip(features, labels):
        gradient = (1 / (1 + np.exp(-weights @ row)) - label) * row
        squared_gradient_sum += gradient**2
        weights -= (
            config.alpha * gradient / (config.beta + np.sqrt(squared_gradient_sum))
        )
    assert config.weights(*state) == pytest.approx(weights)
    assert not TrainingConfig(l1=99).weights(*state).any()


def test_correctly_classifies_mislabelled_held_out_documents(spark, tmp_path):
    examples = {doc_id: example(doc_id) for doc_id in range(600)}
    labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, (_, label) in examples.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(doc_id, text) for doc_id, (text, _) in examples.items()],
        labels=labels,
    )
    scores = jobs.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scores
    )
    assert (
        np.mean(
            [row.predicted == examples[row.doc_id][1] for row in scores if row.held_out]
        )
        >= 0.97
    )


def test_sharded_training_is_invariant_to_partitioning_and_duplicates(spark):
    docs_df = make_documents_df(
        spark, ((doc_id, example(doc_id)[0]) for doc_id in range(600))
    )
    labels_df = make_labels_df(
        spark, ((doc_id, example(doc_id)[1]) for doc_id in range(500))
    )
    config = TrainingConfig(max_examples=400, shard_words=8_000)
    model, repartitioned_model = (
        fit_quality_model(df, labels_df, config)
        for df in (docs_df, docs_df.union(docs_df).repartition(3))
    )
    assert np.allclose(model.weights, repartitioned_model.weights)
    held_out_scores = model.score(docs_df.filter("doc_id >= 500")).collect()
    assert (
        np.mean(
            [(score >= 0.5) == example(doc_id)[1] for doc_id, score in held_out_scores]
        )
        >= 0.97
    )


def test_scores_all_edge_case_documents(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    labels_df = make_labels_df(
        spark,
        [
            (9_001, 0),
            (9_004, 1),
            (9_005, 1),
            (9_005, 0),
            (9_006, None),
            (9_003, 7),
            (None, 0),
        ],
    )
    scores = fit_quality_model(docs_df, labels_df).score(docs_df).collect()
    assert sorted_rows(row[:1] for row in scores) == sorted_rows(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 < row.score < 1 for row in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[9_001]
        == scores_by_id[9_002]
        == scores_by_id[9_003]
        < scores_by_id[9_004]
    )


def test_empty_training_set_yields_neutral_scores(spark):
    model = fit_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert sorted_rows(model.score(make_documents_df(spark, [(1, "some text")]))) == [
        (1, 0.5)
    ]
    assert model.score(make_documents_df(spark, [])).collect() == []
