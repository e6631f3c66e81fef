import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.passages import FEATURES
from emberline.llm.quality import (
    AttentionPass,
    drop_low_quality,
    fit_quality,
    initial_weights,
)
from tests.llm.support import (
    assert_rows_preserved,
    make_edge_case_rows,
    documents,
    is_held_out,
    labels,
    generate_text,
)
from tests.support import brute_force_auc, sql_to_pandas

# Synthetic spam, exactly one passage long.
SPAM_PASSAGE = " ".join(["BUY!!", "$$$"] * 32)


def make_text_with_spam(seed: int, num_passages: int, spam_index: int | None) -> str:
    return " ".join(
        SPAM_PASSAGE if index == spam_index else generate_text(seed * 1000 + index, 64)
        for index in range(num_passages)
    )


def predict_quality(model, texts):
    predictions = (
        documents(enumerate(texts)).select("doc_id", model.assess("text")).collect()
    )
    return [result for _, result in sorted(predictions)]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on documents that are labelled low quality if any passage is spam."""
    rows = [
        (n, make_text_with_spam(n, 4 + n % 9, None if n % 2 else n % 3))
        for n in range(200)
    ]
    return fit_quality(
        documents([*rows, (900, None)]),
        labels("quality", [(n, n % 2) for n in (*range(200), 900)]),
    )


def test_classifies_held_out_documents_accurately(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).toPandas()
    assert (
        scores.held_out == scores.doc_id.map(is_held_out)
    ).all() and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    test_set = scores[scores.held_out].merge(sql_to_pandas("FROM labels", data_dir))
    assert (
        test_set.eval("predicted == quality").mean() >= 0.97
        and brute_force_auc(test_set.quality == 1, test_set.score) >= 0.99
    )


def test_attention_identifies_spam_passage_at_end_of_long_text(model):
    spam_result, clean_result = predict_quality(
        model, [make_text_with_spam(500, 30, 29), make_text_with_spam(501, 30, None)]
    )
    assert spam_result.score < 0.5 < clean_result.score
    assert (
        spam_result.attention[29] > 0.5
        and len(spam_result.attention) == 30
        and sum(spam_result.attention) == pytest.approx(1)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, value.shape)
        for name, value in initial_weights(rng, 0.5).items()
    }
    passages = rng.normal(size=(9, FEATURES))
    passage_counts = np.array([1, 5, 3])
    targets = np.array([1, 0, 1])

    def compute_loss(**overrides):
        return -np.log(
            np.abs(
                1
                - targets
                - AttentionPass(weights | overrides, passages, passage_counts).scores
            )
        ).mean()

    for name, gradient in (
        AttentionPass(weights, passages, passage_counts).gradient(targets).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(**{name: weights[name] + step}) - compute_loss(
            **{name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_scores_all_edge_case_rows(model):
    texts = [text for _, text in make_edge_case_rows()]
    scores = [result.score for result in predict_quality(model, texts)]
    assert (
        scores[:4] == [0.0] * 4
        and len(scores) == len(texts)
        and all(0 < score <= 1 for score in scores[4:])
    )


def test_filter_preserves_high_quality_rows(model):
    retained_rows = [
        (1, generate_text(1, 128)),
        (1, generate_text(1, 128)),
        (None, generate_text(2, 640)),
    ]
    docs_df = documents([*retained_rows, (1, SPAM_PASSAGE), (2, None), (3, "")])
    assert_rows_preserved(drop_low_quality(docs_df, model), docs_df, retained_rows)
    assert drop_low_quality(documents([]), model).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, None)], 1 / 3)],
)
def test_falls_back_to_prior_with_fewer_than_two_classes(spark, marks, score):
    model = fit_quality(
        documents([(1, "some words"), (2, "more words")]), labels("quality", marks)
    )
    assert predict_quality(model, ["anything"])[0].score == pytest.approx(score)
