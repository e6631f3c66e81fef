"""Column expressions for numeric arrays: validation, norms and class ranking."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    exp,
    forall,
    get,
    lit,
    sort_array,
    transform,
    try_divide,
)

from emberline.functions.columns import ColumnOrName, as_column, record
from emberline.functions.numbers import is_finite


def is_valid_vector(vector: ColumnOrName, size: int) -> Column:
    """Return whether the array contains exactly ``size`` values, all finite. Never null."""
    return ((F.size(vector) == size) & forall(vector, is_finite)).eqNullSafe(True)


def squared_norm(vector: ColumnOrName) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def argmax_label(scores: ColumnOrName, labels: Sequence[Any]) -> Column:
    """Return the highest-scoring label, breaking ties by order in ``labels``."""
    return get(
        lit(list(labels)), (array_position(scores, array_max(scores)) - 1).cast("int")
    )


def top_labels(scores: ColumnOrName, labels: Sequence[Any], k: int) -> Column:
    """Return the top ``k`` labels by descending score, breaking ties by order in ``labels``."""
    ranked = sort_array(
        transform(scores, lambda score, index: record(loss=0.0 - score, index=index))
    )
    return transform(
        F.slice(ranked, 1, k), lambda entry: get(lit(list(labels)), entry["index"])
    )


def label_score(scores: ColumnOrName, labels: Sequence[Any], label: Any) -> Column:
    """Return the score for ``label``, or 0 if it is not in ``labels``."""
    return get(scores, labels.index(label)) if label in labels else lit(0.0)


def top_probability(logits: ColumnOrName) -> Column:
    """Return the maximum softmax probability, subtracting the largest logit to avoid overflow."""
    logits = as_column(logits)
    initial_state = record(top=array_max(logits), total=lit(0.0))
    return aggregate(
        logits,
        initial_state,
        lambda acc, logit: record(
            top=acc["top"], total=acc["total"] + exp(logit - acc["top"])
        ),
        lambda acc: try_divide(lit(1.0), acc["total"]),
    )
