import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linktide.llm import jobs, latent
from linktide.llm.decontamination import (
    LeakCriteria,
    common_subsequence_length,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from linktide.llm.words import Words
from linktide.plans.literals import literal_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sorted_rows,
    generate_text,
    write_corpus,
)


def make_benchmark_df(spark, rows, schema="item_id bigint, text string"):
    return literal_table(spark, list(rows), schema)


def perturb_text(text: str, seed: int) -> str:
    """Randomly substitute, delete or insert a word at one sixth of the word positions."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), len(words) // 6):
        random_word = generate_text(rng.random(), 1)
        words[index] = rng.choice([random_word, "", f"{words[index]} {random_word}"])
    return " ".join(words)


def brute_force_contamination(rows, items, criteria=LeakCriteria()):
    """Return the best match over all windows for each leaked document-item pair. An item's last four words are its answer."""
    items, leaks = [(item_id, text.split()) for item_id, text in items], {}
    for doc_id, doc_words in ((doc_id, text.split()) for doc_id, text in rows):
        doc_vocab = set(doc_words)
        for item_id, item_words in items:
            item_length = len(item_words)
            answer = item_words[-4:]
            if item_length < criteria.min_item_words or sum(
                map(doc_vocab.__contains__, item_words)
            ) < min(item_length, 8):
                continue
            for offset in range(-item_length, len(doc_words)):
                window = doc_words[
                    max(0, offset - item_length // 2) : offset
                    + item_length
                    + item_length // 2
                    + len(answer)
                ]
                lcs_length = common_subsequence_length(item_words, window)
                answer_found = f" {' '.join(answer)} " in f" {' '.join(window)} "
                min_overlap = (
                    criteria.min_overlap_with_answer
                    if answer_found
                    else criteria.min_overlap
                )
                if lcs_length >= max(min(item_length, 8), min_overlap * item_length):
                    leaks[doc_id, item_id] = max(
                        leaks.get((doc_id, item_id), ()),
                        (lcs_length / item_length, answer_found),
                    )
    return [(*pair, *best_match) for pair, best_match in leaks.items()]


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=30)
)
def test_lcs_length_matches_dynamic_programming_reference(left, right):
    row = [0] * (len(left) + 1)
    for right_word in right:
        prev_row, row = row, [0]
        for index, left_word in enumerate(left):
            row.append(
                prev_row[index] + 1
                if right_word == left_word
                else max(prev_row[index + 1], row[index])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_word_hashes_ignore_case_punctuation_and_position():
    words = Words(["Élan, élan—ÉLAN", "", "?!", "x 漢字 élan"])
    hashes = words.hashes().tolist()
    assert words.sizes.tolist() == [3, 0, 0, 4]
    assert len({*hashes[:3], hashes[-1]}) == 1 and len(set(hashes)) == 4


def test_latent_space_separates_topics(spark):
    rng = random.Random(0)
    topics = [[f"{letter}{index}" for index in range(12)] for letter in "xyz"]
    rows = [
        (doc_id, " ".join(rng.choices(topics[doc_id % 3], k=80)))
        for doc_id in range(150)
    ]
    latent_space = latent.fit_latent_space(
        [literal_table(spark, rows, "doc_id bigint, text string")], rank=3
    )
    topic_halves = Words(
        [" ".join(topic[start : start + 6]) for topic in topics for start in (0, 6)]
    )
    vectors = latent_space.embed(
        latent.to_term_ids(topic_halves.hashes()).reshape(-1, 6)
    )
    assert ((vectors @ vectors.T > 0.8) == np.kron(np.eye(3), np.ones((2, 2)))).all()


def test_cosine_index_matches_exact_search():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4_000, latent.LATENT_DIMENSIONS))
    queries = vectors[:1_000] + rng.normal(
        scale=0.65, size=(1_000, latent.LATENT_DIMENSIONS)
    )
    vectors, queries = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in (vectors, queries)
    )
    actual = [
        pair
        for block in latent.CosineIndex(vectors).search(queries, 0.8)
        for pair in zip(*block)
    ]
    expected = list(zip(*np.nonzero(queries @ vectors.T >= 0.8)))
    assert len(actual) == len(expected) > 0
    assert sorted(actual) == expected


def test_detects_copied_items_at_every_offset_and_length(spark, tmp_path):
    items = [
        (length, generate_text(1_000 + length, length, "bb"))
        for length in (4, 6, 7, 14, 15, 16, 40, 300)
    ]
    leaks = [
        (
            item_id,
            f"{generate_text(offset, offset)} {text.upper()}! {generate_text(item_id, 9)}",
        )
        for item_id, text in items
        for offset in range(9)
    ]
    rows = [
        *enumerate(text for _, text in leaks),
        *((500 + seed, generate_text(seed, 200, "bb")) for seed in range(100)),
    ]
    report_df = jobs.benchmark_leaks(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items)
    )
    expected = [
        (doc_id, True, 1, item_id, 1.0, True)
        for doc_id, (item_id, _) in enumerate(leaks)
    ]
    expected += [(500 + seed, False, 0, None, 0.0, False) for seed in range(100)]
    assert sorted_rows(report_df) == sorted_rows(expected)


def test_perturbed_item_recall_is_at_least_90_percent_across_benchmark_blocks(spark):
    items = [
        (item_id, generate_text(2_000 + item_id, 30 + item_id % 30))
        for item_id in range(150)
    ]
    rows = [
        (
            item_id,
            f"{generate_text(item_id, item_id)} {perturb_text(text, item_id)} {generate_text(-item_id, 20)}",
        )
        for item_id, text in items
    ]
    leaks = find_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        block_bytes=25_000,
    ).collect()
    assert all(leak.doc_id == leak.item_id and leak.overlap > 0.8 for leak in leaks)
    assert len(leaks) >= 0.9 * len(items)


def test_detects_perturbed_short_items_in_large_benchmark(spark):
    # The benchmark items and their perturbed copies are synthetic.
    items = [
        (item_id, generate_text(5_000 + item_id, 12 + item_id % 13, "bb"))
        for item_id in range(3_000)
    ]
    rows = []
    for item_id, text in items[:120]:
        words = [
            "other" if (index + 1) % (4 + item_id % 2) == 0 else word
            for index, word in enumerate(text.split())
        ]
        rows.append(
            (
                item_id,
                f"{generate_text(item_id, item_id % 17, 'bb')} {' '.join(words)} {generate_text(-item_id, 9, 'bb')}",
            )
        )
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted_rows(leaks_df.drop("text_hash", "near_word")) == sorted_rows(
        brute_force_contamination(rows, items)
    )
    assert sorted_rows(leaks_df.select("item_id", "near_word")) == sorted_rows(
        (item_id, item_id % 17) for item_id, _ in rows
    )


@pytest.mark.parametrize(
    "criteria", [LeakCriteria(), LeakCriteria(min_overlap=0.9, min_item_words=1)]
)
def test_leaks_in_repetitive_texts_match_brute_force(spark, criteria):
    rng = random.Random(0)
    items, rows = (
        [
            (
                row_id,
                " ".join(
                    rng.choices(
                        "bcdefghi"[: 1 + row_id % 8], k=rng.randrange(word_limit)
                    )
                ),
            )
            for row_id in range(40)
        ]
        for word_limit in (30, 120)
    )
    leaks_df = find_leaks(
        make_documents_df(spark, rows), make_benchmark_df(spark, items), criteria
    )
    assert sorted_rows(leaks_df.drop("text_hash", "near_word")) == sorted_rows(
        brute_force_contamination(rows, items, criteria)
    )


def test_partial_overlap_is_flagged_only_when_answer_is_present(spark):
    question_a = generate_text(1, 40)
    question_b = generate_text(2, 40)
    prefix_a, prefix_b = (
        " ".join(text.split()[:26]) for text in (question_a, question_b)
    )
    rows = [
        (1, f"{prefix_a} so 42 apples"),
        (2, f"{prefix_a} so 42 pears"),
        (3, f"{prefix_b} blue"),
        (4, prefix_b),
    ]
    items = [(1, question_a, "42 apples"), (2, f"{question_b}\nAnswer: Blue", None)]
    benchmark_df = make_benchmark_df(
        spark, items, "item_id bigint, text string, answer string"
    )
    leaks_df = find_leaks(make_documents_df(spark, rows), benchmark_df).select(
        "doc_id", "item_id", "answer_found"
    )
    assert sorted_rows(leaks_df) == [(1, 1, True), (3, 2, True)]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    items = [
        (1, LONG_TEXT[-200:]),
        (2, generate_text(-3, 30)),
        (2, generate_text(-3, 30)),
        (None, generate_text(-5, 30)),
        (4, None),
        (5, "ka"),
    ]
    docs_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [*items, (6, "?!")]))
    assert clean_df.columns == docs_df.columns
    expected = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if row[1] not in (LONG_TEXT, generate_text(-3, 70), generate_text(-5, 70))
    ]
    assert sorted_rows(clean_df.select("doc_id", "text")) == sorted_rows(expected)


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []),
            make_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).count()
        == 0
    )
    for items in ([], [(1, "?!")]):
        report_df = contamination_report(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, items)
        )
        assert sorted_rows(report_df) == [(1, False, 0, None, 0.0, False)]
