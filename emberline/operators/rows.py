"""Type coercion, schema alignment, deduplication and sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from emberline.functions.columns import ColumnOrName, or_default
from emberline.functions.numbers import finite_or_null
from emberline.functions.payloads import INTEGER
from emberline.operators.ranking import top_n_per_group, with_row_index
from emberline.plans.lineage import checkpoint

DEFAULT_SEED = 42


def coerce_defaults(
    df: DataFrame, defaults: Mapping[str, bool | int | float]
) -> DataFrame:
    """Cast each column to the type of its default, which replaces missing, null, non-finite and unparseable values.

    Integers are truncated toward zero.
    """

    def coerce_column(name: str, default: bool | int | float) -> Column:
        value = col(name) if name in df.columns else lit(None)
        if isinstance(default, bool):
            return or_default(value.try_cast("boolean"), default)
        if isinstance(default, int):
            return or_default(
                coalesce(value.try_cast("bigint"), INTEGER.read(value.cast("string"))),
                default,
            )
        return or_default(finite_or_null(value.try_cast("double")), default)

    return df.withColumns(
        {name: coerce_column(name, default) for name, default in defaults.items()}
    )


def conformed_columns(df: DataFrame, schema: StructType) -> list[Column]:
    """Return the select expressions that conform ``df`` to ``schema``.

    Missing columns become null, extra columns are dropped, and arrays are serialised as JSON for string fields.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column:
        if field.name not in source_types:
            return lit(None).cast(field.dataType).alias(field.name)
        if source_types[field.name] == field.dataType:
            return col(field.name)
        if (
            isinstance(source_types[field.name], ArrayType)
            and field.dataType == StringType()
        ):
            return or_default(to_json(field.name), "[]").alias(field.name)
        return col(field.name).try_cast(field.dataType).alias(field.name)

    return [conform_column(field) for field in schema]


def dedup_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order. Sort descending to keep the latest or largest.

    Each task emits one row per key, so a heavily duplicated key costs no more to shuffle than any other.
    """
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deterministic_rand(
    keys: Sequence[ColumnOrName], seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1) that depends only on the keys and the seed.

    Unlike ``rand``, it is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def sample_rows(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    fraction: float,
    seed: int = DEFAULT_SEED,
    cap: int | None = None,
) -> DataFrame:
    """Return a deterministic Bernoulli sample, optionally limited to ``cap`` rows.

    Capping keeps the rows with the lowest random values, so the sample stays uniform. It uses a range sort, since a
    plain limit would send up to ``cap`` rows from every task to a single partition.
    """
    random_value = deterministic_rand(keys, seed)
    sampled = df.filter(random_value < fraction)
    if cap is None:
        return sampled
    sampled = checkpoint(sampled)
    if sampled.count() <= cap:
        return sampled
    return (
        with_row_index(sampled, [random_value, *keys], "_position")
        .filter(col("_position") < cap)
        .drop("_position")
    )
