import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)
from pyspark.sql.functions import col, count_if, lit, when

from emberline.ml import classification, metrics
from emberline.ml.evaluation import evaluate_predictions
from emberline.ml.factorisation import MAX_BLOCK_PAIRS, choose_block_counts, fit_factors
from emberline.ml.features import Projection, numeric_stages, standardise
from emberline.ml.matching import top_matches
from emberline.ml.splits import split_stratified
from emberline.vectors import queries
from tests.support import assert_rows, get_executed_plan, read_report, read_table_rows


def test_stratified_split_is_exact_and_deterministic(spark):
    label = (
        when(col("id") < 2, "rare")
        .when(col("id") < 15, "some")
        .when(col("id") < 990, "most")
    )
    df = spark.range(1000).withColumn("label", label)
    split_df = split_stratified(df, "label", ["id"])
    assert_rows(
        split_df.groupBy("label").agg(count_if("held_out")),
        [("rare", 0), ("some", 3), ("most", 195), (None, 0)],
    )
    assert_rows(
        split_stratified(df.repartition(3), "label", ["id"]), split_df.collect()
    )


def test_near_constant_feature_standardises_to_zero(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.1 + 0.2, 2.0), (0.3, 3.0)], ["a", "b"])
    assert_rows(
        standardise(df, {"za": "a", "zb": "b"}).select("za", "zb"),
        [(0.0, -1.0), (0.0, 0.0), (0.0, 1.0)],
    )


def test_metrics_match_mllib_evaluators(spark):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, 300).astype(float)
    df = spark.createDataFrame(
        pd.DataFrame(
            {
                "label": labels,
                "prediction": np.maximum(1, labels + rng.integers(-1, 2, 300)),
            }
        )
    )
    metric_names = ["accuracy", "weightedPrecision", "weightedRecall", "f1"]
    assert_rows(
        metrics.classification_metrics(df, "label", "prediction"),
        [
            [
                MulticlassClassificationEvaluator(metricName=name).evaluate(df)
                for name in metric_names
            ]
        ],
    )
    evaluators = [
        MulticlassClassificationEvaluator(metricName="fMeasureByLabel", metricLabel=i)
        for i in range(3)
    ]
    macro = metrics.classification_metrics(
        df, "label", "prediction", average="macro"
    ).first()
    zero_support_f1 = 0.0
    assert macro.macro_f1 == pytest.approx(
        np.mean(
            [*(evaluator.evaluate(df) for evaluator in evaluators), zero_support_f1]
        )
    )
    regression_scores = [
        RegressionEvaluator(metricName=name).evaluate(df)
        for name in ("rmse", "mae", "r2")
    ]
    assert_rows(
        metrics.regression_metrics(df, "label", "prediction"),
        [(300, *regression_scores)],
    )
    binary_df = df.withColumn("label", (col("label") == 2).cast("double"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", numBins=0
    ).evaluate(binary_df)
    assert_rows(metrics.roc_auc(df, col("label") == 2, "prediction"), [(auc,)])
    assert_rows(metrics.roc_auc(df, lit(True), "prediction"), [(None,)])


@pytest.mark.parametrize("classes", [0, 1, 3])
def test_gbt_classifier_save_load_round_trip(spark, tmp_path, classes):
    df = spark.range(90).select(
        "id", (col("id") % 3).alias("x"), (col("id") % 3 * 10).cast("int").alias("y")
    )
    fitted = classification.fit_classifier(
        df.where(col("x") < classes),
        "y",
        ["id"],
        numeric_stages(["x"]),
        classification.make_gbt_learner(2, 2),
    )
    fitted.save(str(tmp_path / "model"))
    model = classification.Classifier.load(spark, str(tmp_path / "model"))
    expected = {0: [None] * 3, 1: [0] * 3, 3: [0, 10, 20]}[classes]
    assert_rows(
        model.predict(df).select("x", "predicted").distinct(), enumerate(expected)
    )
    assert sum(model.with_probabilities(df).first().probabilities) == pytest.approx(
        min(classes, 1)
    )


@pytest.mark.parametrize(
    ("candidate_count", "block_size"),
    [(3, 100), (2500, 5000), (2500, 150), (6000, 2000)],
)
def test_top_matches_equal_brute_force(spark, candidate_count, block_size):
    rng = np.random.default_rng(2)
    query_vectors = np.vstack([rng.normal(size=(2100, 4)), np.zeros(4)]).astype(
        np.float32
    )
    candidates = (rng.normal(size=(candidate_count, 4)) + 1).astype(np.float32)
    candidates[::3] = candidates[0]
    input_dfs = (
        spark.createDataFrame(
            [(2**40 + i, vector) for i, vector in enumerate(matrix.tolist())],
            "id bigint, vector array<float>",
        )
        for matrix in (query_vectors, candidates)
    )
    matches = top_matches(*input_dfs, k=5, block_size=block_size)
    assert "Cartesian" not in get_executed_plan(
        matches
    ) and "NestedLoop" not in get_executed_plan(matches)
    actual = matches.toPandas().sort_values(["id", "place"])
    scores = query_vectors.astype(float) @ candidates.T
    np.testing.assert_allclose(
        actual.score.to_numpy().reshape(len(query_vectors), -1),
        -np.sort(-scores)[:, :5],
    )
    np.testing.assert_allclose(
        actual.score, scores[actual.id - 2**40, actual.match_id - 2**40]
    )
    assert not actual.duplicated(["id", "match_id"]).any()


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((0, 0, 0, 8), (1, 1)),
        ((10**9, 10**8, 10**6, 8), (100, 100)),
        ((10**9, 10**8, 10**6, 8000), (1000, 1000)),
        ((10**10, 10**9, 10**7, 400), (1000, 1000)),
        ((10**11, 10**9, 10**7, 8000), (1000, 1000)),
        ((10**11, 10**9, 200, 8000), (5000, 200)),
        ((10**11, 50, 10**9, 8000), (50, 10_000)),
    ],
)
def test_block_pair_count_is_bounded(sizes, expected):
    assert (
        choose_block_counts(*sizes) == expected and np.prod(expected) <= MAX_BLOCK_PAIRS
    )


def test_fit_classifier_raises_when_max_classes_is_exceeded(spark):
    train = spark.range(30).withColumn("kind", col("id") % 3)
    stages = numeric_stages(["id"])
    with pytest.raises(ValueError, match="more than 2 classes"):
        classification.fit_classifier(
            train, "kind", ["id"], stages, classification.naive_bayes(), max_classes=2
        )


def test_evaluation_reports_regression_classification_and_ranking_metrics(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (4.0, 7.0), (6.0, 5.0), (9.0, 8.0), (None, 1.0)],
        ["truth", "guess"],
    )
    result = evaluate_predictions(df, "truth", "guess", [5], ["low", "high"], 5)
    scores = result.rows.first()
    assert (scores.mae, scores.rmse, scores.accuracy, scores.roc_auc) == pytest.approx(
        (1.5, 3**0.5, 0.75, 0.75)
    )
    confusion_matrix = [
        ("low", "low", 1),
        ("low", "high", 1),
        ("high", "low", 0),
        ("high", "high", 2),
    ]
    assert_rows(result.reports["confusion"], confusion_matrix)


def test_ids_with_same_low_32_bits_do_not_collide(spark):
    ratings = [(1, 7, 3), (1 + 2**32, 7 + 2**32, 3), (5, 9, 0)]
    factors = fit_factors(
        spark.createDataFrame(ratings, ["user_id", "product_id", "rating"]),
        implicit=True,
        iterations=3,
    )
    recommendations = (
        factors.recommend_products(1).where("score > 0").select("user_id", "product_id")
    )
    assert_rows(recommendations, [rating[:2] for rating in ratings[:2]])
    assert_rows(factors.coverage(), [(3, 3)])


def test_pca_matches_numpy_svd(spark, any_dir, tmp_path):
    embeddings = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_table_rows(any_dir, "embeddings")
    }
    valid_vectors = {
        key: vector
        for key, vector in sorted(embeddings.items())
        if np.isfinite(vector).sum() == len(vector) == 64
    }
    centred = np.array(list(valid_vectors.values())) - np.mean(
        list(valid_vectors.values()), axis=0
    )
    squared_singular_values = np.linalg.svd(centred, compute_uv=False)[:50] ** 2

    result = (
        queries.reduce_embeddings(spark, any_dir, str(tmp_path))
        .toPandas()
        .sort_values("vec_id")
    )
    reduced = np.stack(result.reduced)
    assert list(result.vec_id) == list(valid_vectors)
    np.testing.assert_allclose(
        reduced.T @ reduced, np.diag(squared_singular_values), atol=1e-6
    )
    np.testing.assert_allclose(result.total_sq, (centred**2).sum(axis=1))
    assert read_report(tmp_path, "explained_variance")[-1][
        "cumulative_share"
    ] == pytest.approx(result.kept_sq.sum() / result.total_sq.sum())
    projection = Projection.load(spark, str(tmp_path / "models" / "projection"))
    np.testing.assert_allclose(centred @ projection.components.T, reduced, atol=1e-6)
