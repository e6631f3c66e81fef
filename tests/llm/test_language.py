import math

import pytest

from emberline.llm import queries
from emberline.llm.language import fit_languages
from emberline.sources.constants import create_dataframe
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    is_held_out,
    generate_text,
    with_clashing_columns,
)
from tests.support import sql_to_pandas


def fit_language_model(rows, **kwargs):
    return fit_languages(
        with_clashing_columns(create_dataframe(rows, "lang string, text string")),
        **kwargs,
    )


def predict_languages(model, texts):
    predictions = (
        documents(enumerate(texts)).select("doc_id", model.identify("text")).collect()
    )
    return [tuple(result) for _, result in sorted(predictions)]


@pytest.fixture(scope="module")
def model(spark):
    # Both languages are synthetic.
    rows = [
        ("aa", "mana mana mana nama kolo"),
        ("bb", "kolo kolo loko"),
        (None, "mana " * 99),
    ]
    return fit_language_model([*rows, ("cc", None), ("dd", "")])


def test_identifies_language_of_held_out_documents(spark, data_dir):
    predictions = (
        queries.languages(spark, data_dir)
        .toPandas()
        .merge(sql_to_pandas("FROM documents", data_dir), how="right")
    )
    assert (
        predictions.held_out == predictions.doc_id.map(is_held_out)
    ).all() and predictions.score.between(0, 1).all()
    assert predictions[predictions.held_out].eval("lang_pred == lang").mean() >= 0.98


def test_scores_known_word_by_per_language_frequency(model):
    assert model.languages == ["aa", "bb"]
    odds = (2 / 3) / (1 / 5)
    single_word_result, repeated_word_result = predict_languages(
        model, ["Kolo!", "kolo, KOLO"]
    )
    assert single_word_result == ("bb", pytest.approx(odds / (1 + odds)))
    assert repeated_word_result == (
        "bb",
        pytest.approx(1 / (1 + odds ** -math.sqrt(2))),
    )


def test_unseen_words_back_off_to_shorter_ngrams(model):
    assert [
        language
        for language, _ in predict_languages(model, ["manaxx", "xxloko", "xokx", "xkx"])
    ] == ["aa", *["bb"] * 3]


def test_texts_without_letters_are_undetermined_and_ties_use_most_frequent_language(
    model,
):
    assert predict_languages(model, [None, "", "12 + 3", "\u0301🙂", "日本語"]) == [
        ("und", 0.0)
    ] * 4 + [("aa", 0.5)]


def test_long_text_is_not_truncated(model):
    assert (
        predict_languages(model, ["mana " * 400_000 + "loko " * 900_000])[0][0] == "bb"
    )


def test_model_size_respects_entry_limit(spark):
    model = fit_language_model(
        [
            ("aa", generate_text(1, 5000, "abcd")),
            ("bb", generate_text(2, 5000, "cdef")),
        ],
        model_entries=240,
    )
    assert 100 < sum(len(features) for features, _ in model.profiles) <= 240
    assert [
        language
        for language, _ in predict_languages(
            model, [generate_text(3, 9, "abcd"), generate_text(4, 9, "cdef")]
        )
    ] == ["aa", "bb"]


def test_trains_and_predicts_on_edge_cases_without_dropping_rows(spark):
    rows = make_edge_case_rows()
    model = fit_language_model([("aa", text) for _, text in rows])
    languages = [
        row[0].language
        for row in documents(rows).select(model.identify("text")).collect()
    ]
    assert sorted(languages) == ["aa"] * (len(rows) - 4) + ["und"] * 4


def test_empty_tables(spark, model):
    assert predict_languages(fit_language_model([]), ["words"]) == [("und", 0.0)]
    assert predict_languages(model, []) == []
