"""Deterministic train/test splits based on row keys, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberline.operators.joins import broadcast_if_small
from emberline.operators.ranking import with_row_index
from emberline.operators.rows import DEFAULT_SEED, deterministic_rand

TEST_FRACTION = 0.2


def split_random(
    df: DataFrame,
    keys: Sequence[str],
    among: Column | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark about ``test_fraction`` of the rows, or of those matching ``among``, as ``held_out``.

    Rows with equal keys go to the same split, so duplicates of training rows never leak into the test set.
    """
    is_sampled = deterministic_rand(keys, seed) < test_fraction
    return df.withColumn(
        "held_out", is_sampled if among is None else is_sampled & among.eqNullSafe(True)
    )


def split_stratified(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mark exactly ``round(n * test_fraction)`` of each label's n rows as ``held_out``, excluding null labels.

    Rows are ranked with a range-partitioned sort, so even a heavily skewed label is distributed across all tasks.
    """
    ranked = with_row_index(
        df, [label_col, deterministic_rand(keys, seed), *keys], "_position"
    )
    test_end = F.min("_position") + F.round(count("*") * test_fraction).cast("bigint")
    cutoffs = ranked.groupBy(label_col).agg(test_end.alias("_test_end"))
    held_out = (col("_position") < col("_test_end")).eqNullSafe(True)
    return ranked.join(broadcast_if_small(cutoffs), label_col, "left").select(
        *df.columns, held_out.alias("held_out")
    )


def training_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col("held_out"))


def held_out_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("held_out"))
