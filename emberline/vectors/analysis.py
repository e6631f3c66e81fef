"""Dimensionality reduction and classification for vector columns."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, when

from emberline.functions.columns import or_default
from emberline.functions.vectors import (
    is_valid_vector,
    squared_norm,
    top_labels,
    top_probability,
)
from emberline.ml.features import fit_pca
from emberline.operators.inference import ModelLoader, apply_batch_model
from emberline.plans.study import Study


def reduce_vectors(df: DataFrame, vector_col: str, dim: int, k: int = 50) -> Study:
    """Replace each vector with its top ``k`` principal components, dropping rows without ``dim`` finite values.

    ``total_sq`` and ``kept_sq`` are the squared norms of the centred and ``reduced`` vectors respectively.
    The result includes an ``explained_variance`` report.
    """
    valid_df = df.filter(is_valid_vector(vector_col, dim))
    projection = fit_pca(valid_df, vector_col, dim, k)
    reduced_df = valid_df.withColumn(
        "reduced", projection.project(vector_col)
    ).withColumns(
        {
            "total_sq": squared_norm(projection.centred(vector_col)),
            "kept_sq": squared_norm("reduced"),
        }
    )
    return Study(
        reduced_df.drop(vector_col),
        {"explained_variance": projection.explained_variance()},
        {"projection": projection},
    )


def rank_classes(
    df: DataFrame,
    logits_col: str,
    labels: Sequence[Any],
    default_label: Any,
    k: int = 5,
) -> DataFrame:
    """Replace a logits column with ``best_class``, its softmax ``confidence`` and the ``k`` ``top_classes``.

    Rows without exactly one finite logit per label get ``default_label``, confidence 0 and null ``top_classes``.
    """
    is_valid = is_valid_vector(logits_col, len(labels))
    ranked_df = df.withColumn(
        "top_classes", when(is_valid, top_labels(logits_col, labels, k))
    )
    return ranked_df.select(
        *(name for name in df.columns if name != logits_col),
        or_default(get("top_classes", 0), default_label).alias("best_class"),
        when(is_valid, top_probability(logits_col)).otherwise(0.0).alias("confidence"),
        "top_classes",
    )


def classify_vectors(
    df: DataFrame,
    vector_col: str,
    dim: int,
    load_model: ModelLoader,
    num_classes: int,
    k: int = 5,
    batch_size: int = 32,
) -> DataFrame:
    """Rank zero-indexed classes using a model that maps a batch of vectors to logits.

    A vector gets class -1 if it does not consist of ``dim`` finite values or if inference fails on it.
    """
    valid_vector = when(is_valid_vector(vector_col, dim), col(vector_col))
    scored_df = df.withColumn(
        "_logits",
        apply_batch_model(
            valid_vector, load_model, "array<double>", batch_size=batch_size
        ),
    )
    return rank_classes(
        scored_df.drop(vector_col), "_logits", range(num_classes), -1, k
    )
