"""Sentiment classifiers for preprocessed tweets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from emberline.functions.vectors import argmax_label, label_score
from emberline.ml.classification import (
    Classifier,
    fit_classifier,
    logistic,
    naive_bayes,
)
from emberline.ml.metrics import class_report
from emberline.ml.selection import compare_classifiers
from emberline.ml.splits import (
    held_out_rows,
    split_random,
    split_stratified,
    training_rows,
)
from emberline.ml.tfidf import fit_vocabulary, hashed_tfidf_stages
from emberline.operators.aggregates import pivot_counts
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.sources.constants import create_dataframe
from emberline.sources.folders import Folder
from emberline.tweets.cleaning import (
    DEFAULT_RULES,
    SENTIMENTS,
    CleaningRules,
    filter_labelled,
)

_KEY_COLUMNS = ["tweet_id"]


@dataclass(frozen=True)
class SentimentModel:
    """A classifier bundled with the cleaning rules applied to its training data."""

    cleaning: Transformer
    classifier: Classifier

    def score(self, tweets: DataFrame) -> DataFrame:
        """Add ``text_clean``, ``p_LABEL`` for each sentiment and ``predicted_sentiment`` to rows with ``text``."""
        labels = self.classifier.labels
        scored_df = self.classifier.with_probabilities(
            self.cleaning.transform(tweets.drop("text_clean")), "_chances"
        )
        probability_cols = {
            f"p_{label}": label_score("_chances", labels, label) for label in SENTIMENTS
        }
        predicted_label = argmax_label("_chances", labels).cast("string")
        return scored_df.withColumns(
            {**probability_cols, "predicted_sentiment": predicted_label}
        ).drop("_chances")

    def save(self, path: str, overwrite: bool = False) -> None:
        self.classifier.save(path, overwrite)
        self.cleaning.save(f"{path}/cleaning")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` holds a complete model by checking for the cleaning stage, which is written last."""
        return any(
            name.startswith("part-")
            for name in Folder(spark, f"{path}/cleaning/metadata").children()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"There is no saved sentiment model at {path}")
        return cls(
            SQLTransformer.load(f"{path}/cleaning"), Classifier.load(spark, path)
        )


def _prepare_training_data(preprocessed_df: DataFrame) -> DataFrame:
    return checkpoint(
        filter_labelled(preprocessed_df).select(
            *_KEY_COLUMNS, "text_clean", "sentiment"
        )
    )


def _with_cleaning_rules(
    classifiers: Mapping[str, Classifier], rules: CleaningRules
) -> dict[str, SentimentModel]:
    return {
        name: SentimentModel(rules.stage("text_clean"), classifier)
        for name, classifier in classifiers.items()
    }


def train_hashed_classifiers(
    preprocessed_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    num_features: int = 10_000,
) -> Study:
    """Train Naive Bayes and unregularised logistic regression on hashed TF-IDF features.

    The result has one prediction per tweet and model, plus a ``held_out_scores`` report.
    ``rules`` must be the rules that produced ``text_clean``; they are saved with each model.
    """
    split_df = split_random(_prepare_training_data(preprocessed_df), _KEY_COLUMNS)
    estimators = {"naive_bayes": naive_bayes(), "logistic": logistic()}
    comparison = compare_classifiers(
        split_df,
        "sentiment",
        _KEY_COLUMNS,
        hashed_tfidf_stages("text_clean", num_features),
        estimators,
    )
    return Study(
        comparison.predictions,
        {"held_out_scores": comparison.scores},
        _with_cleaning_rules(comparison.classifiers, rules),
    )


def compare_ngram_classifiers(
    preprocessed_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    vocab_size: int = 10_000,
) -> Study:
    """Compare Naive Bayes and regularised logistic regression on unigram and bigram TF-IDF features.

    Models are evaluated on a stratified 20% test split. The result has one row per model and true sentiment,
    with confusion counts, per-class metrics and overall model metrics.
    """
    split_df = split_stratified(
        _prepare_training_data(preprocessed_df), "sentiment", _KEY_COLUMNS
    )
    vocabulary = fit_vocabulary(training_rows(split_df), "text_clean", vocab_size)
    estimators = {
        "naive_bayes": naive_bayes(),
        "logistic": logistic(max_iterations=500, c=1.0),
    }
    comparison = compare_classifiers(
        split_df, "sentiment", _KEY_COLUMNS, vocabulary.stages, estimators
    )

    held_out_df = held_out_rows(comparison.predictions)
    group_keys = ["model_name", "sentiment"]
    model_labels_df = create_dataframe(
        [(name, label) for name in estimators for label in SENTIMENTS],
        "model_name string, sentiment string",
    )
    confusion_df = held_out_df.groupBy(*group_keys).agg(
        count("*").alias("support"),
        *pivot_counts("predicted", {f"as_{label}": label for label in SENTIMENTS}),
    )
    class_metrics_df = class_report(
        held_out_df, "sentiment", "predicted", ["model_name"]
    ).withColumnRenamed("label", "sentiment")
    report_df = (
        model_labels_df.join(confusion_df, group_keys, "left")
        .join(class_metrics_df.drop("support"), group_keys, "left")
        .join(
            comparison.scores.select("model_name", "accuracy", "weighted_f1"),
            "model_name",
            "left",
        )
        .fillna(0)
        .withColumn("is_best", col("model_name") == comparison.best)
    )
    return Study(
        report_df,
        models={
            **_with_cleaning_rules(comparison.classifiers, rules),
            "vocabulary": vocabulary,
        },
    )


def train_serving_model(
    preprocessed_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    vocab_size: int = 10_000,
) -> SentimentModel:
    """Fit the regularised logistic regression model on all labelled tweets."""
    train_df = _prepare_training_data(preprocessed_df)
    stages = fit_vocabulary(train_df, "text_clean", vocab_size).stages
    classifier = fit_classifier(
        train_df, "sentiment", _KEY_COLUMNS, stages, logistic(max_iterations=500, c=1.0)
    )
    return SentimentModel(rules.stage("text_clean"), classifier)
