import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.toxicity import TermCounts, drop_toxic, fit_ordinal, fit_toxicity
from tests.llm.support import (
    assert_rows_preserved,
    make_edge_case_rows,
    documents,
    is_held_out,
    labels,
    generate_text,
)
from tests.support import brute_force_auc, sql_to_pandas

# Synthetic insults, indexed by toxicity grade.
INSULTS = ["", "zwurst", "quuxty", "vyrrst"]


def make_text_with_toxicity(seed: int, grade: int) -> str:
    return f"{generate_text(seed, 10 + seed % 90)} {INSULTS[grade]}"


def predict_toxicity(model, texts):
    predictions = (
        documents(enumerate(texts)).select("doc_id", model.assess("text")).collect()
    )
    return [result for _, result in sorted(predictions)]


@pytest.fixture(scope="module")
def model(spark):
    grades = [(n, max(n % 7 - 3, 0)) for n in range(700)]
    return fit_toxicity(
        documents((n, make_text_with_toxicity(n, grade)) for n, grade in grades),
        labels("toxic", grades),
    )


def test_held_out_recall_is_high_and_false_positive_rate_is_low(spark, data_dir):
    predictions = queries.toxicity_grades(spark, data_dir).toPandas()
    ground_truth = sql_to_pandas(
        "SELECT doc_id, toxic = 1 AS known FROM labels", data_dir
    )
    test_set = predictions[predictions.doc_id.map(is_held_out)].merge(ground_truth)
    assert (
        set(predictions.grade) == {0, 1, 2, 3}
        and (predictions.toxic == (predictions.grade > 0)).all()
    )
    assert (
        test_set.toxic[test_set.known].mean() >= 0.7
        and test_set.toxic[~test_set.known].mean() <= 0.01
    )
    assert brute_force_auc(test_set.known, test_set.severity) >= 0.85


def test_predicts_correct_grade_for_unseen_texts(model):
    results = predict_toxicity(
        model, [make_text_with_toxicity(1000 + grade, grade) for grade in range(4)]
    )
    assert [result.grade for result in results] == [0, 1, 2, 3] and (
        np.diff(model.thresholds) > 0
    ).all()
    assert [result.severity for result in results] == pytest.approx(
        [0, 1, 2, 3], abs=0.1
    )


def test_ordinal_regression_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(0)
    counts = rng.poisson(1.0, (20_000, 3))
    weights = np.array([2.0, 1.0, 0.0])
    thresholds = np.array([1.0, 2.5, 3.0])
    grades = np.searchsorted(
        thresholds, np.log1p(counts) @ weights + rng.logistic(size=len(counts))
    )
    text_indices, term_indices = np.nonzero(counts)
    fitted = fit_ordinal(
        np.arange(3),
        TermCounts(
            text_indices,
            term_indices,
            counts[text_indices, term_indices],
            np.zeros(len(counts)),
        ),
        grades,
        0.0,
    )
    np.testing.assert_allclose(
        np.bincount(fitted.keys, fitted.weights, 3), weights, atol=0.1
    )
    np.testing.assert_allclose(fitted.thresholds, thresholds, atol=0.1)


def test_detects_inflected_insult_at_end_of_long_text(model):
    text = generate_text(3, 50_000)
    assert [
        result.grade > 0
        for result in predict_toxicity(model, [text, f"{text} VYRRSTS!"])
    ] == [False, True]


def test_filter_preserves_non_toxic_edge_case_rows(model):
    docs_df = documents(
        [
            *make_edge_case_rows(),
            (60, make_text_with_toxicity(1, 1)),
            (None, make_text_with_toxicity(2, 3)),
        ]
    )
    assert_rows_preserved(drop_toxic(docs_df, model), docs_df, make_edge_case_rows())
    assert predict_toxicity(model, [None, "", "?!"]) == [(0.0, 0, 0.0)] * 3
    assert drop_toxic(documents([]), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], (0, 0, 0)), ([(1, 0), (2, None)], (0, 0, 0)), ([(1, 2)], (2, 2, 1))],
)
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, marks, expected):
    model = fit_toxicity(
        documents([(1, "some words"), (2, None)]), labels("toxic", marks), flag_grades=3
    )
    assert predict_toxicity(model, ["anything"]) == [expected]
