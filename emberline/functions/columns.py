"""General-purpose helpers for building column expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def or_default(value: ColumnOrName, default: Any) -> Column:
    """Replace nulls with the literal ``default``."""
    return coalesce(value, lit(default))


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions are treated as false."""
    return coalesce(
        *(when(condition, lit(label)) for label, condition in rules.items()),
        lit(default)
    )


def map_values(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in a small literal map, falling back to ``default``."""
    lookup = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return or_default(try_element_at(lookup, as_column(value)), default)


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Sequence[Column]) -> Column:
    """Emit one row per struct, so that several groupings can be computed in a single pass over the input."""
    return inline(array(*structs))
