"""Exact evaluation metrics as DataFrames. ``by`` lists grouping columns, such as the model name.

A metric is null when it is undefined because of empty input or zero variance.
"""

from collections.abc import Sequence
from typing import Any, Literal

import numpy as np
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from emberline.functions.columns import ColumnOrName, as_column, explode_structs, record
from emberline.functions.numbers import safe_divide
from emberline.operators.ranking import with_exclusive_running_total
from emberline.sources.constants import create_dataframe


def regression_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``rmse``, ``mae`` and ``r2`` over rows where both values are non-null."""
    error = as_column(prediction) - as_column(actual)
    mse = avg(error * error)
    return (
        df.filter(error.isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            (1 - try_divide(mse, var_pop(actual))).alias("r2"),
        )
    )


def _confusion_counts(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str]
) -> DataFrame:
    grouped = df.groupBy(
        *by, as_column(actual).alias("truth"), as_column(predicted).alias("predicted")
    )
    return grouped.agg(count("*").alias("cases"))


def confusion_matrix(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, labels: Sequence[Any]
) -> DataFrame:
    """Count ``cases`` per ``truth`` and ``predicted`` label, with a row for every pair of ``labels``."""
    counts = _confusion_counts(df, actual, predicted, ())
    zeros = create_dataframe(
        [(first, second, 0) for first in labels for second in labels], counts.schema
    )
    return (
        counts.unionByName(zeros)
        .groupBy("truth", "predicted")
        .agg(F.sum("cases").alias("cases"))
    )


def class_report(
    df: DataFrame, actual: ColumnOrName, predicted: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``support``, ``class_precision``, ``class_recall`` and ``class_f1`` per ``label``.

    A metric with a zero denominator is 0.
    """
    cases = col("cases")
    zero = lit(0).cast("bigint")
    true_positives = when(col("truth") == col("predicted"), cases).otherwise(zero)
    label_counts = [
        record(label="truth", support=cases, named=zero, hits=true_positives),
        record(label="predicted", support=zero, named=cases, hits=zero),
    ]
    support = F.sum("support")
    predicted_count = F.sum("named")
    true_positives = F.sum("hits")
    return (
        _confusion_counts(df, actual, predicted, by)
        .select(*by, explode_structs(label_counts))
        .groupBy(*by, "label")
        .agg(
            support.alias("support"),
            safe_divide(true_positives, predicted_count).alias("class_precision"),
            safe_divide(true_positives, support).alias("class_recall"),
            safe_divide(2 * true_positives, support + predicted_count).alias(
                "class_f1"
            ),
        )
    )


def classification_metrics(
    df: DataFrame,
    actual: ColumnOrName,
    predicted: ColumnOrName,
    by: Sequence[str] = (),
    average: Literal["weighted", "macro"] = "weighted",
) -> DataFrame:
    """Compute ``accuracy`` and support-weighted (``weighted_``) or unweighted (``macro_``) precision, recall and F1.

    The macro average includes classes that appear only in the predictions.
    """

    def weighted_mean(metric_col: str) -> Column:
        return try_divide(F.sum(col(metric_col) * col("support")), F.sum("support"))

    mean = weighted_mean if average == "weighted" else avg
    means = (
        mean(f"class_{name}").alias(f"{average}_{name}")
        for name in ("precision", "recall", "f1")
    )
    return (
        class_report(df, actual, predicted, by)
        .groupBy(*by)
        .agg(weighted_mean("class_recall").alias("accuracy"), *means)
    )


def roc_auc(df: DataFrame, is_positive: ColumnOrName, score: ColumnOrName) -> DataFrame:
    """Compute ``roc_auc``: the probability that a positive scores higher than a negative, with ties counting as half.

    Uses counts per distinct score and a running total, which avoids both pairwise comparison and binning.
    """
    is_positive = as_column(is_positive)
    counts = df.groupBy(as_column(score).alias("score")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    cumulative = with_exclusive_running_total(
        counts.filter(col("score").isNotNull()), ["score"], "negatives", "outscored"
    )
    u_statistic = F.sum(col("positives") * (col("outscored") + col("negatives") / 2))
    return cumulative.agg(
        try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("roc_auc")
    )


def feature_importance(
    stages: Sequence[Transformer], features: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the top ``k`` features, ranked in ``place``, by mean importance across the tree models in ``stages``."""
    model_importances = [
        stage.featureImportances.toArray()
        for stage in stages
        if hasattr(type(stage), "featureImportances")
    ]
    importances = (
        dict(zip(features, np.mean(model_importances, axis=0).tolist()))
        if model_importances
        else {}
    )
    ranked = sorted(importances, key=lambda name: (-importances[name], name))[:k]
    rows = [(rank, name, importances[name]) for rank, name in enumerate(ranked, 1)]
    return create_dataframe(rows, "place int, feature string, importance double")
