"""Evaluation of numeric predictions with both regression and classification metrics."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from emberline.functions.numbers import bucketize
from emberline.ml import metrics
from emberline.operators.joins import join_scalar
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study


def evaluate_predictions(
    df: DataFrame,
    actual: str,
    prediction: str,
    edges: Sequence[float],
    labels: Sequence[Any],
    positive_threshold: float,
) -> Study:
    """Compute one row of regression metrics, classification metrics on values bucketed by ``edges``, and ROC AUC.

    For ROC AUC, actual values of at least ``positive_threshold`` form the positive class. Rows missing either value
    are dropped. Reports: ``confusion`` (including zero-count cells) and ``classes``.
    """
    valid_df = checkpoint(df.select(actual, prediction).dropna())
    true_class = bucketize(actual, edges, labels)
    predicted_class = bucketize(prediction, edges, labels)
    metrics_df = metrics.regression_metrics(valid_df, actual, prediction)
    metrics_df = join_scalar(
        metrics_df,
        metrics.classification_metrics(valid_df, true_class, predicted_class),
    )
    metrics_df = join_scalar(
        metrics_df,
        metrics.roc_auc(valid_df, col(actual) >= positive_threshold, prediction),
    )
    reports = {
        "confusion": metrics.confusion_matrix(
            valid_df, true_class, predicted_class, labels
        ),
        "classes": metrics.class_report(valid_df, true_class, predicted_class),
    }
    return Study(metrics_df, reports)
