"""Top-k selection and exact global ranking without moving a whole table into a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftleft,
    size,
    spark_partition_id,
    struct,
)

from emberline.functions.columns import ColumnOrName, any_of, record
from emberline.plans.lineage import checkpoint


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``k`` rows, ranked from 1. Each task keeps a heap of ``k``; only the final rows are ranked."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, ranked from 1.

    Spark plans this pattern as a window group limit that also runs before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``. Even a very large group then shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n)


def _partition_offsets(partitioned: DataFrame, weight: Column) -> DataFrame:
    """Return the cumulative weight before each range partition. One row per partition, so it is safe to broadcast."""
    sizes = partitioned.groupBy("_slice").agg(F.sum(weight).alias("_size"))
    offset = F.sum("_size").over(Window.orderBy("_slice")) - col("_size")
    return broadcast(sizes.select("_slice", offset.alias("_offset")))


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order.

    Rows are range-partitioned and sorted, indexed within each partition, and offset by the sizes of the preceding
    partitions. The checkpoint pins the sampled range bounds, so indices stay stable after executor loss.
    """
    partition_id = spark_partition_id()
    index_in_partition = monotonically_increasing_id() - shiftleft(
        partition_id.cast("bigint"), 33
    )
    partitioned = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_slice": partition_id, "_index": index_in_partition}
        )
    )
    with_offsets = partitioned.join(_partition_offsets(partitioned, lit(1)), "_slice")
    return with_offsets.select(
        *df.columns, (col("_offset") + col("_index")).alias(name)
    )


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], weight: str, name: str
) -> DataFrame:
    """Add a running total of ``weight`` that excludes the current row, computed using range partitions."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = partitioned.join(
        _partition_offsets(partitioned, col(weight)), "_slice"
    )
    return with_offsets.select(
        *df.columns,
        (col("_offset") + F.sum(weight).over(window) - col(weight)).alias(name)
    )


def index_distinct_values(
    df: DataFrame, column: str, name: str, commonest_first: bool = False
) -> DataFrame:
    """Index the distinct values of a column from 0, in ascending order or by descending frequency."""
    order_by = [desc("count"), column] if commonest_first else [column]
    return with_row_index(df.groupBy(column).count(), order_by, name).drop("count")


def global_ntiles(
    df: DataFrame, key: str, sort_exprs: Mapping[str, Column], num_tiles: int = 4
) -> DataFrame:
    """Add an exact global ``ntile`` column for each numeric expression in ``sort_exprs``.

    Rows are ordered by the expression ascending, nulls first, and then by the unique ``key``. A single range sort of
    (value, key) pairs covers all expressions and yields the first pair of each tile. Rows are then assigned to tiles
    by comparison with these few boundaries, without being shuffled.
    """
    rows = checkpoint(df.withColumn("_values", array(*sort_exprs.values())))
    row_count = rows.count()
    base_size, remainder = divmod(row_count, num_tiles)
    start_ranks = [
        tile * base_size + min(tile, remainder)
        for tile in range(1, min(num_tiles, row_count))
    ]

    pairs = rows.select(
        posexplode("_values").alias("order_no", "value"), col(key).alias("key")
    )
    ranked = with_row_index(pairs, ["order_no", "value", "key"])
    rank = col("position") - col("order_no").cast("bigint") * row_count
    boundary_rows = ranked.filter(any_of(rank == start for start in start_ranks))
    boundaries = boundary_rows.agg(
        collect_list(record(order_no="order_no", start=struct("value", "key")))
    ).scalar()

    def assign_tile(expr_index: int) -> Column:
        sort_key = record(value=col("_values")[expr_index], key=key)
        return (
            size(
                F.filter(
                    "_cuts",
                    lambda bound: (bound["order_no"] == expr_index)
                    & (bound["start"] <= sort_key),
                )
            )
            + 1
        )

    tile_columns = {
        name: assign_tile(expr_index) for expr_index, name in enumerate(sort_exprs)
    }
    return (
        rows.withColumn("_cuts", boundaries)
        .withColumns(tile_columns)
        .drop("_values", "_cuts")
    )
