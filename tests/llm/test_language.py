import zlib

import pytest

from linktide.llm import jobs, language
from linktide.llm.language import fit_language_model, filter_by_language_score
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_documents_df,
    sorted_rows,
    generate_text,
    write_corpus,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 100, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ]
    invalid_rows = [
        (1, None, "dd"),
        (2, "123", "ee"),
        (3, "xyz", None),
        (None, "xyz", "und"),
    ]
    return fit_language_model(
        make_documents_df(spark, rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert model.languages == ("aa", "bb", "cc")


@pytest.mark.parametrize(
    "words", [{"bb": 200}, {"cc": 140, "aa": 60}, {"aa": 100, "bb": 70, "cc": 30}]
)
def test_infers_languages_and_proportions_of_mixed_text(model, words):
    (prediction,) = model.infer(
        [" ".join(generate_text(99, count, lang) for lang, count in words.items())]
    ).to_pylist()
    assert [component["lang"] for component in prediction["mixture"]] == list(words)
    assert [
        component["share"] * 200 for component in prediction["mixture"]
    ] == pytest.approx(list(words.values()), abs=3)
    assert (prediction["lang"], prediction["score"]) == pytest.approx(
        tuple(prediction["mixture"][0].values())
    )


def test_penalty_prevents_single_foreign_word_from_adding_language(model):
    text = f"{generate_text(99, 50)} {generate_text(99, 1, 'bb')}"
    assert [
        len(model.infer([text], penalty)[0]["mixture"])
        for penalty in (language.LANGUAGE_PENALTY, 0)
    ] == [1, 2]


def test_batch_inference_matches_single_text_inference(model):
    texts = [
        generate_text(1, 3),
        "",
        f"{generate_text(2, 30, 'bb')} {generate_text(3, 20, 'cc')}",
        "xyz",
        generate_text(4, 500, "cc"),
    ]
    assert model.infer(texts).to_pylist() == [
        model.infer([text])[0].as_py() for text in texts
    ]


def test_identifies_language_of_mislabelled_held_out_documents(spark, tmp_path):
    true_langs = {doc_id: list(SYLLABLES)[doc_id % 3] for doc_id in range(300)}
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_langs
    }
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id % 40, lang),
            "zz" if held_out[doc_id] else lang,
        )
        for doc_id, lang in true_langs.items()
    ]
    report_df = jobs.document_languages(spark, write_corpus(tmp_path, documents=rows))
    expected = [(doc_id, held_out[doc_id], lang) for doc_id, lang in true_langs.items()]
    assert sorted_rows(
        report_df.filter("score BETWEEN 0.5 AND 1").select(*report_df.columns[:3])
    ) == sorted_rows(expected)


def test_handles_edge_case_documents(spark, model):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 \u0301"), (2, "αβγ δεζ")]
    )
    predictions = model.identify(docs_df).collect()
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS) + 2
    expected_undetermined = [
        (doc_id, "und", 0.0, []) for doc_id in (1, 9_001, 9_002, 9_003)
    ]
    assert (
        sorted_rows(row for row in predictions if row.lang not in model.languages)
        == expected_undetermined
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(
        EDGE_CASE_DOCUMENTS[3:-1]
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_documents_df(
            spark, [(1, "same words", "y"), (2, "same words", "x")], LABELLED_SCHEMA
        )
    )
    prediction = tied_model.infer(["same words"])[0].as_py()
    assert (prediction["lang"], prediction["score"]) == ("x", pytest.approx(0.5))


def test_empty_model_filters_out_only_texts_without_letters(spark):
    empty_model = fit_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = make_documents_df(spark, [(1, "text"), (2, "42")])
    assert [row.lang for row in empty_model.identify(docs_df).collect()] == [
        "und",
        "und",
    ]
    assert sorted_rows(
        filter_by_language_score(docs_df, empty_model).select("doc_id")
    ) == [(1,)]


def test_rejects_high_cardinality_label_column(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="2 different values"):
        fit_language_model(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")], LABELLED_SCHEMA)
        )
