"""Query plan and partitioning adjustments that the optimiser does not make on its own."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from emberline.plans.lineage import checkpoint

# Iterative training incurs per-task overhead on every iteration, so small inputs get few partitions.
_MIN_ROWS_PER_TASK = 4_000
_MAX_ROWS_PER_TASK = 1_000_000


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, ensuring that their expensive expressions are evaluated only once.

    Predicate pushdown inlines an expression into every filter that uses it, so a parse followed by three filters
    would run four times. Filters on a generator's output cannot be pushed below it; filters on the other columns
    are still pushed down to the scan.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), inline(array(values))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few file splits so that CPU-heavy work uses every core.

    Streams and tables with at least one split per core are returned unchanged, so large inputs are never shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )


def choose_partition_count(
    spark: SparkSession, row_count: int, min_rows_per_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Return the number of partitions to use for iterative training on ``row_count`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_rows_per_task)
    )
    return max(1, parallelism, math.ceil(row_count / _MAX_ROWS_PER_TASK))


def checkpoint_in_stable_order(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Checkpoint training data in a deterministic order based only on its unique ``keys``.

    MLlib sampling depends on partition and row position, so this makes a seeded fit reproducible, even when a lost
    partition is reread. Pass ``row_count``, if known, to save a pass over the data.
    """
    if row_count is None:
        df = checkpoint(df)
        row_count = df.count()
    return checkpoint(
        df.repartition(
            choose_partition_count(df.sparkSession, row_count), *keys
        ).sortWithinPartitions(*keys)
    )
