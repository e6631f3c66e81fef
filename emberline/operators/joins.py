"""Skew-resistant joins that broadcast only tables of known size."""

from collections.abc import Mapping, Sequence
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    map_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from emberline.functions.columns import ColumnOrName, as_column, or_default

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT_BUCKET = 50_000
_SLOT_BYTES = 8


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size in bytes. Fixed-width values are sized without being read."""
    slot = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot,
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_value_bytes(map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return coalesce(
            aggregate(
                value,
                slot,
                lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
            ),
            slot,
        )
    return (
        slot + or_default(octet_length(value), 0)
        if isinstance(data_type, StringType | BinaryType)
        else slot
    )


def is_broadcastable(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> bool:
    """Check in a single pass whether ``df`` is within both the row and byte limits."""
    rows = df.select(struct("*").alias("row"))
    row_count, size_bytes = rows.agg(
        count("*"), F.sum(_estimate_value_bytes(col("row"), df.schema))
    ).first()
    return row_count <= max_rows and (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint if ``df`` is within ``max_rows`` and ``max_bytes``; otherwise return it unchanged."""
    return broadcast(df) if is_broadcastable(df, max_rows, max_bytes) else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that a table that grows with the input is not broadcast.

    Spark estimates sizes from compressed files and counts an array as one element, so it can mistake gigabytes of
    computed vectors for a few megabytes and collect them for a broadcast.
    """
    return df.hint("merge")


def _max_salt_buckets(df: DataFrame) -> int:
    """Return the salt bucket limit. A few per shuffle partition balance the load; more only add replication."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return 8 * int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    df: DataFrame, rows_per_slice: int, bucket_count_col: str
) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket counts.

    Counting uses partial aggregation and reads only the key. The bucket size is at least the total row count of the
    large keys divided by the bucket limit. Fewer keys than that limit can exceed this size, which bounds the
    broadcast, and every other key fills only a fraction of a partition.
    """
    large_keys = df.groupBy("_key").count().filter(col("count") > rows_per_slice)
    min_bucket_size = large_keys.agg(F.sum("count") / _max_salt_buckets(df)).scalar()
    bucket_count = ceil(col("count") / greatest(min_bucket_size, lit(rows_per_slice)))
    return broadcast(
        large_keys.select("_key", bucket_count.alias(bucket_count_col)).filter(
            col(bucket_count_col) > 1
        )
    )


def _assign_salt(
    df: DataFrame, hot_keys: DataFrame, salt_col: str, spread_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign each row to one salt bucket of its key. Null keys never match, so they can take any salt."""
    row_hash = xxhash64(*spread_by)
    salt = when(col("_key").isNull(), row_hash).otherwise(
        pmod(row_hash, or_default(salt_col, 1))
    )
    return df.join(hot_keys, "_key", "left").withColumn(salt_col, salt)


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, salt_col: str
) -> DataFrame:
    """Replicate each row across all salt buckets of its key."""
    flagged = df.join(hot_keys, "_key", "left").withColumn(
        f"{salt_col}_copied", col(salt_col).isNotNull()
    )
    return flagged.withColumn(
        salt_col, explode(sequence(lit(0), or_default(salt_col, 1) - 1))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: ColumnOrName,
    right_key: ColumnOrName,
    how: Literal["inner", "left"] = "inner",
    spread_by: Sequence[ColumnOrName] | None = None,
    right_spread_by: Sequence[ColumnOrName] | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    may_broadcast: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys with more than ``rows_per_slice`` rows to split them across tasks.

    The left rows of a hot key are assigned to salt buckets by a hash of ``spread_by`` (all columns by default), and
    its right rows are replicated to every bucket. Other keys are not replicated. If the right side can also be skewed,
    pass ``right_spread_by`` to salt in both directions. AQE skew handling alone is not enough: it cannot split the
    right side of a left join, nor any join with a side that comes directly from an aggregation on the join key.

    Both sides keep all their columns, so their names must not overlap. Spark still broadcasts a side it estimates to
    be small; disable ``may_broadcast`` if a side is far larger than its source files.
    """
    columns = left.columns + right.columns
    keyed_left = left.withColumn("_key", as_column(left_key))
    keyed_right = right.withColumns(
        {"_key": as_column(right_key), "_matched": lit(True)}
    ).dropna(subset="_key")

    hot_keys = _find_hot_keys(keyed_left, rows_per_slice, "_row")
    salted_left = _assign_salt(keyed_left, hot_keys, "_row", spread_by or left.columns)
    salted_right = _replicate_across_salts(keyed_right, hot_keys, "_row")
    if not right_spread_by:
        return salted_left.join(
            salted_right if may_broadcast else force_shuffle_join(salted_right),
            ["_key", "_row"],
            how,
        ).select(columns)

    hot_keys = _find_hot_keys(keyed_right, rows_per_slice, "_column")
    salted_left = _replicate_across_salts(salted_left, hot_keys, "_column")
    salted_right = _assign_salt(salted_right, hot_keys, "_column", right_spread_by)
    # A replicated left row always matches in some bucket, so drop the unmatched copies produced by empty buckets.
    joined = salted_left.join(
        salted_right if may_broadcast else force_shuffle_join(salted_right),
        ["_key", "_row", "_column"],
        how,
    )
    return joined.filter(col("_matched") | ~col("_column_copied")).select(columns)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    defaults: Mapping[str, Any] | None = None,
    spread_by: Sequence[ColumnOrName] | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup table with one row per ``key``, filling unmatched or null values from ``defaults``.

    The lookup table is measured first. A small one is broadcast to avoid shuffling ``df``; otherwise the join is salted.
    """
    renamed = lookup_df.withColumnRenamed(key, "_lookup_key")
    if is_broadcastable(lookup_df, max_broadcast_rows):
        joined = df.join(broadcast(renamed), col(key) == col("_lookup_key"), "left")
    else:
        joined = salted_join(df, renamed, key, "_lookup_key", "left", spread_by)
    return joined.drop("_lookup_key").withColumns(
        {name: or_default(name, value) for name, value in (defaults or {}).items()}
    )


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    suffixes: tuple[str, str],
    row_id: str,
) -> DataFrame:
    """Inner-join two DataFrames, adding each side's suffix to overlapping column names.

    ``row_id`` is a column on both sides that distinguishes duplicate rows so that hot keys can be salted. It is
    dropped from the result.
    """
    shared_columns = set(left.columns) & set(right.columns)
    left_renames, right_renames = (
        {name: name + suffix for name in shared_columns} for suffix in suffixes
    )
    joined = salted_join(
        left.withColumnsRenamed(left_renames),
        right.withColumnsRenamed(right_renames),
        left_renames.get(left_key, left_key),
        right_renames.get(right_key, right_key),
        spread_by=[left_renames[row_id]],
        right_spread_by=[right_renames[row_id]],
    )
    return joined.drop(left_renames[row_id], right_renames[row_id])


def join_scalar(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a global aggregate, to every row using a scalar subquery."""
    return df.withColumn("_scalars", single_row_df.select(struct("*")).scalar()).select(
        *df.columns, "_scalars.*"
    )
