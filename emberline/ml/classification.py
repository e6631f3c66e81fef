"""Classification learners, concurrent training on a shared DataFrame, and the fitted classifier."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import Normalizer, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, array_repeat, col, lit

from emberline.functions.vectors import argmax_label
from emberline.ml.features import FEATURES_COL
from emberline.ml.persistence import load_stages, save_stages
from emberline.operators.rows import DEFAULT_SEED
from emberline.plans.concurrency import run_concurrently
from emberline.plans.layout import checkpoint_in_stable_order
from emberline.sources.constants import create_dataframe

MAX_CLASSES = 1_000

_LABEL_INDEX_COL = "_class_no"
_PROBABILITY_COL = "_probability"
_OUTPUT_COL_PARAMS = {
    "rawPredictionCol": "_margin",
    "probabilityCol": _PROBABILITY_COL,
    "predictionCol": "_prediction",
}
_COL_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": _LABEL_INDEX_COL,
    **_OUTPUT_COL_PARAMS,
}

# Takes the training DataFrame and the number of classes, and returns the fitted stages that add the probabilities.
Learner = Callable[[DataFrame, int], list[Transformer]]


def naive_bayes(smoothing: float = 0.5) -> Learner:
    """Return a multinomial naive Bayes learner, which fits in a single pass."""
    return lambda train_df, num_classes: [
        NaiveBayes(smoothing=smoothing, **_COL_PARAMS).fit(train_df)
    ]


def logistic(max_iterations: int = 100, c: float | None = None) -> Learner:
    """Return a multinomial logistic regression learner.

    It minimises ``c * summed loss + |w|^2 / 2``, or the unregularised loss if ``c`` is None.
    """

    def fit(train_df: DataFrame, num_classes: int) -> list[Transformer]:
        penalty = (
            {}
            if c is None
            else {"regParam": 1 / (c * train_df.count()), "standardization": False}
        )
        estimator = LogisticRegression(
            maxIter=max_iterations,
            tol=1e-4,
            family="multinomial",
            **penalty,
            **_COL_PARAMS,
        )
        return [estimator.fit(train_df)]

    return fit


def forest(
    num_trees: int = 50, max_depth: int = 5, seed: int = DEFAULT_SEED
) -> Learner:
    """Return a random forest learner."""
    params = {"numTrees": num_trees, "maxDepth": max_depth, "seed": seed}
    return lambda train_df, num_classes: [
        RandomForestClassifier(**params, **_COL_PARAMS).fit(train_df)
    ]


def make_gbt_learner(
    iterations: int = 150,
    max_depth: int = 8,
    step_size: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Learner:
    """Return a one-vs-rest gradient-boosted trees learner, with class probabilities normalised to sum to 1.

    Unlike PySpark's ``OneVsRest``, the fitted model outputs probabilities and scores without a per-row Python UDF.
    """

    def fit_binary(train_df: DataFrame, class_index: int) -> Transformer:
        gbt = GBTClassifier(
            featuresCol=FEATURES_COL,
            maxIter=iterations,
            maxDepth=max_depth,
            stepSize=step_size,
            seed=seed,
        )
        binary_df = train_df.select(
            FEATURES_COL,
            (col(_LABEL_INDEX_COL) == class_index).cast("double").alias("label"),
        )
        output_params = {
            gbt.getParam(name): f"{column}_{class_index}"
            for name, column in _OUTPUT_COL_PARAMS.items()
        }
        return gbt.fit(binary_df, output_params)

    def fit(train_df: DataFrame, num_classes: int) -> list[Transformer]:
        models = run_concurrently(
            train_df.sparkSession,
            [partial(fit_binary, train_df, i) for i in range(num_classes)],
        )
        return [
            *models,
            VectorAssembler(
                inputCols=[model.getProbabilityCol() for model in models],
                outputCol="_no_and_yes",
            ),
            VectorSlicer(
                inputCol="_no_and_yes",
                outputCol="_yes",
                indices=list(range(1, 2 * num_classes, 2)),
            ),
            Normalizer(inputCol="_yes", outputCol=_PROBABILITY_COL, p=1.0),
        ]

    return fit


@dataclass(frozen=True)
class Classifier:
    """Fitted feature stages and model, for scoring batch or streaming DataFrames.

    ``labels`` holds the training labels in ascending order. With fewer than two labels there are no stages, and
    the classifier always predicts the single label, or null if there is none.
    """

    labels: tuple[Any, ...]
    stages: tuple[Transformer, ...]
    label_type: str = "string"

    def with_probabilities(
        self, df: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add an array column of class probabilities, in the order of ``labels``."""
        if not self.stages:
            return df.withColumn(output_col, array_repeat(lit(1.0), len(self.labels)))
        scored = PipelineModel(list(self.stages)).transform(df)
        return scored.select(
            *df.columns, vector_to_array(_PROBABILITY_COL).alias(output_col)
        )

    def predict(self, df: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add a column with the most probable label."""
        predicted_label = argmax_label(output_col, self.labels).cast(self.label_type)
        return self.with_probabilities(df, output_col).withColumn(
            output_col, predicted_label
        )

    def save(self, path: str, overwrite: bool = False) -> None:
        save_stages(self.stages, path, overwrite)
        create_dataframe(
            [(list(self.labels),)], f"labels array<{self.label_type}>"
        ).write.parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        labels_df = spark.read.parquet(f"{path}/labels")
        label_type = labels_df.schema["labels"].dataType.elementType.simpleString()
        return cls(
            tuple(labels_df.first().labels), load_stages(spark, path), label_type
        )


def fit_classifiers(
    train_df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    feature_stages: Sequence,
    learners: Mapping[Any, Learner],
    max_classes: int = MAX_CLASSES,
) -> dict[Any, Classifier]:
    """Fit the feature stages once on the labelled rows, then fit all learners concurrently.

    ``keys`` identify a row and make training reproducible. Model size grows with the number of classes, so
    exceeding ``max_classes`` is assumed to mean a wrong label column and raises ``ValueError``.
    """
    train_df = train_df.filter(col(label_col).isNotNull())
    label_type = train_df.schema[label_col].dataType.simpleString()
    class_counts = dict(train_df.groupBy(label_col).count().take(max_classes + 1))
    labels = tuple(sorted(class_counts))
    if len(labels) > max_classes:
        raise ValueError(
            f"{label_col} has more than {max_classes} classes; raise max_classes if that is intended"
        )
    if len(labels) < 2:
        return {name: Classifier(labels, (), label_type) for name in learners}

    feature_model = Pipeline(stages=list(feature_stages)).fit(train_df)
    label_index = (array_position(lit(list(labels)), col(label_col)) - 1).cast("double")
    features_df = feature_model.transform(train_df).select(
        *keys, FEATURES_COL, label_index.alias(_LABEL_INDEX_COL)
    )
    ordered_df = checkpoint_in_stable_order(
        features_df, keys, sum(class_counts.values())
    )
    models = run_concurrently(
        train_df.sparkSession,
        [partial(fit, ordered_df, len(labels)) for fit in learners.values()],
    )
    return {
        name: Classifier(labels, (*feature_model.stages, *model), label_type)
        for name, model in zip(learners, models)
    }


def fit_classifier(
    train_df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    feature_stages: Sequence,
    learner: Learner,
    max_classes: int = MAX_CLASSES,
) -> Classifier:
    return fit_classifiers(
        train_df, label_col, keys, feature_stages, {"only": learner}, max_classes
    )["only"]


def predict_with_classifiers(
    df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Apply all classifiers in a single pass, returning one ``predicted`` label per input row and ``model_name``."""
    scored = df
    for name, classifier in classifiers.items():
        scored = classifier.predict(scored, name)
    return scored.unpivot(df.columns, list(classifiers), "model_name", "predicted")
