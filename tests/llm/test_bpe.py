import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from linktide.llm import jobs
from linktide.llm.bpe import (
    PRE_TOKEN,
    Vocabulary,
    encode_texts,
    settled_boundaries,
    merge_chunk_scans,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sorted_rows,
    write_corpus,
)

EDGE_CASE_CHARS = "'slrev aé1٣.\n\t\x1c\x85\xa0\u2028😀漢\u0301"


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=PRE_TOKEN.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(max_examples=1_500)
@given(st.text("'slre a1.\n", max_size=50), st.integers(1, 9), st.integers(0, 9))
def test_merged_chunk_scans_match_full_text_pre_tokens(
    text, chunk_chars, overlap_chars
):
    scans = [
        settled_boundaries(text[start : start + chunk_chars + overlap_chars])
        for start in range(0, len(text), chunk_chars)
    ]
    assert list(merge_chunk_scans(text, scans, chunk_chars)) == PRE_TOKEN.findall(text)


@settings(max_examples=500, deadline=None)
@given(text=st.text(EDGE_CASE_CHARS, max_size=60))
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, expected_ids, text):
    token_ids = vocabulary.encode([PRE_TOKEN.findall(text)])
    assert token_ids.to_pylist() == [expected_ids(text)]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode()]


def test_decode_returns_raw_bytes_and_rejects_unknown_ids(vocabulary):
    token_ids = pa.array([[vocabulary.ranks[b"\xc3"]], None], pa.list_(pa.int32()))
    assert vocabulary.decode(token_ids).to_pylist() == [b"\xc3", b""]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.ranks)]]))


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_encode_handles_small_chunks_and_duplicate_rows(
    spark, vocabulary, expected_ids
):
    rng = random.Random(0)
    rows = [
        (length, "".join(rng.choices(EDGE_CASE_CHARS, k=length)))
        for length in range(80)
    ] + EDGE_CASE_DOCUMENTS[4:]
    encoded_df = encode_texts(
        make_documents_df(spark, rows), vocabulary, chunk_chars=11, overlap_chars=6
    ).drop("text_hash")
    assert sorted_rows(encoded_df) == sorted_rows(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )


def test_token_digests_handle_edge_cases_and_long_texts(spark, tmp_path, expected_ids):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, "ab" * 50_000),
        (2, " " * 70_000 + "x"),
        (3, "<|endoftext|>"),
    ]

    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        hash_inputs = ",".join(map(str, token_ids)), text or ""
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    report_df = jobs.token_digests(spark, write_corpus(tmp_path, documents=rows))
    assert sorted_rows(report_df) == sorted_rows(
        build_expected_row(*row) for row in rows
    )


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert encode_texts(make_documents_df(spark, []), vocabulary).collect() == []
