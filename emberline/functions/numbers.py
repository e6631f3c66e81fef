"""Numeric expressions that never raise: safe division, exact decimal arithmetic, bucketing and lenient parsing."""

import sys
from collections.abc import Callable, Sequence
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, log10, rint, try_divide, when

from emberline.functions.columns import ColumnOrName, as_column, first_match, or_default

PLAIN_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
SCIENTIFIC_DECIMAL = PLAIN_DECIMAL + r"(?:[eE][+-]?\d+)?"
UNSIGNED_INTEGER = r"\+?\d+"
_EXACT_TYPES = ("decimal(24,12)", "decimal(30,4)", "double")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    return when(F.abs(value) <= sys.float_info.max, as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return or_default(try_divide(numerator, denominator), 0.0)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total``, or 0 if the total is 0 or either operand is null."""
    return safe_divide(as_column(part) * 100.0, total)


def cents(price: ColumnOrName) -> Column:
    """Convert a price to whole cents. Integer-valued doubles sum exactly in any row order and avoid overflow."""
    return rint(F.round(price, 2) * 100)


def eval_as_decimal(
    formula: Callable[..., Column], *values: ColumnOrName, places: int | None = None
) -> Column:
    """Evaluate ``formula`` on doubles cast to decimals, so that 0.3 - 0.1 is exactly 0.2.

    Returns a double, rounded half away from zero if ``places`` is given. Large values fall back to a wider decimal type
    with a smaller scale. Values that overflow it are whole numbers, so evaluating them as doubles loses no precision.
    """
    doubles = [as_column(value) for value in values]
    results = [
        formula(*(value.try_cast(data_type) for value in doubles))
        for data_type in _EXACT_TYPES
    ]
    if places is not None:
        results = [F.round(result, places) for result in results]
    return coalesce(*(result.cast("double") for result in results))


def full_match_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches, else null. Guards casts, which also accept ``NaN``, ``1d`` or ``0x1p3``."""
    return when(as_column(text).rlike(rf"\A(?:{pattern})\z"), as_column(text))


def bucketize(
    value: ColumnOrName,
    edges: Sequence[float],
    labels: Sequence[Any],
    closed: Literal["left", "right"] = "left",
) -> Column:
    """Return the label of the bucket containing the value, or null for null input.

    ``edges`` must be ascending, with one more label than edges. ``closed`` sets which bucket boundary is inclusive.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}"
        )
    value = as_column(value)
    conditions = {
        label: value < edge if closed == "left" else value <= edge
        for label, edge in zip(labels, edges)
    }
    return when(value.isNotNull(), first_match(conditions, labels[-1]))


def order_of_magnitude(value: ColumnOrName) -> Column:
    """Return the floor of the base-10 logarithm, or 0 for non-positive values."""
    return when(as_column(value) <= 0, 0).otherwise(floor(log10(value))).cast("int")
