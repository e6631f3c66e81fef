"""Filter full document rows by keys that were selected on narrow tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, to_json, xxhash64

from emberline.operators.joins import broadcast_if_small
from emberline.operators.rows import dedup_by_key


def row_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by id, nulls last."""
    key = struct(isnull(id_column), id_column, xxhash64(text_column))
    # Make the fields nullable to match a stored key's schema, so joining the two needs no cast and keeps partitioning.
    return key.cast("struct<unnamed boolean, id long, digest long>")


def keep_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys``, which must be distinct. The other columns break ties."""
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("row_key"), struct("*").alias("row")
    )
    deduplicated = dedup_by_key(
        keyed_docs, ["row_key"], [to_json(col("row").dropFields(text_column))]
    )
    # Use an inner join: a semi join would be pushed below the deduplication and run before duplicates are removed.
    return deduplicated.join(keys.select("row_key"), "row_key").select("row.*")


def drop_rows_by_key(
    docs: DataFrame, keys: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Drop rows whose ``row_key`` is in ``keys``. Texts are shuffled only if ``keys`` is too large to broadcast."""
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("row_key"), struct("*").alias("row")
    )
    return keyed_docs.join(
        broadcast_if_small(keys.select("row_key").distinct()), "row_key", "left_anti"
    ).select("row.*")
