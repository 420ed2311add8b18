import pyarrow as pa
import pytest

import corpus_pipeline
from linktide.llm import jobs
from linktide.plans.staging import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    sorted_rows,
    generate_text,
    with_clashing_columns,
    write_corpus,
)

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCUMENTS = [
    (seed, generate_text(seed, 300, lang), lang)
    for seed, lang in enumerate(["aa", "bb", "cc"] * 5)
]
DOCUMENTS = [
    *CLEAN_DOCUMENTS,
    *EDGE_CASE_DOCUMENTS,
    (100, "1234 !?", "aa"),
    (101, CLEAN_DOCUMENTS[0][1].upper() + " ka", "aa"),
    (102, f"{generate_text(102, 50)} {BENCHMARK_ITEM} {generate_text(103, 50)}", "aa"),
    # Fake credential for testing redaction.
    (103, f"{generate_text(104, 50)} password=made-up-value", "aa", "web", 0),
]
REDACTED_TEXT = f"{generate_text(104, 50)} password=[REDACTED]"


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_filters_or_redacts_and_preserves_schema(spark, corpus):
    docs_df = with_clashing_columns(jobs.read_table(spark, corpus, "documents"))
    dropped_ids_by_stage = []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(run_stage(spark, docs_df, corpus))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df
    assert dropped_ids_by_stage == [
        [-(2**63), 100, 9_001, 9_002, 9_003],
        [101, 9_005],
        [102],
        [],
    ]
    assert sorted_rows(docs_df.filter("doc_id = 103").select("text", "n_chars")) == [
        (REDACTED_TEXT, len(REDACTED_TEXT))
    ]


def test_output_tokens_decode_to_retained_documents(spark, corpus):
    token_rows = corpus_pipeline.run(spark, corpus).collect()
    decoded_texts = (
        jobs.read_vocabulary()
        .decode(pa.array([row.token_ids for row in token_rows]))
        .cast(pa.string())
        .to_pylist()
    )
    expected = {
        *(row[:2] for row in CLEAN_DOCUMENTS),
        *EDGE_CASE_DOCUMENTS[3:-1],
        (103, REDACTED_TEXT),
    }
    assert sorted_rows(
        zip((row.doc_id for row in token_rows), decoded_texts)
    ) == sorted_rows(expected)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in token_rows
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
