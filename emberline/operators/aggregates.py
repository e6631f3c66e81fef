"""Descriptive statistics. All use map-side partial aggregation before shuffling."""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    least,
    lit,
    nanvl,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)
from pyspark.sql.types import NumericType, StringType, StructField

from emberline.functions.columns import (
    ColumnOrName,
    as_column,
    explode_structs,
    or_default,
    record,
)
from emberline.functions.numbers import finite_or_null, percent
from emberline.operators.joins import broadcast_if_small, join_lookup
from emberline.operators.ranking import with_exclusive_running_total
from emberline.plans.lineage import checkpoint


def pivot_counts(column: ColumnOrName, pivot_values: Mapping[str, Any]) -> list[Column]:
    """Return one row count aggregate per value, 0 if absent. ``pivot_values`` maps output names to values."""
    return [
        count_if(as_column(column) == value).alias(name)
        for name, value in pivot_values.items()
    ]


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(column) + (count(column) < count("*")).cast("bigint")


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation, or null for a constant column, where ``corr`` raises in ANSI mode."""
    return try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x)) * sqrt(regr_syy(y, x)))


def row_count(df: DataFrame) -> Column:
    """Return the row count of ``df`` as a scalar subquery for use in any other DataFrame."""
    return df.agg(count("*")).scalar()


def row_count_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with the input, output and removed row counts of a cleaning step."""
    counts = after.agg(count("*").alias("rows_after")).select(
        row_count(before).alias("rows_before"), "rows_after"
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def merged_row_count_summary(merged: DataFrame, count_col: str) -> DataFrame:
    """Compute :func:`row_count_summary` from the source row counts in ``count_col``, without rescanning the input."""
    counts = merged.agg(
        or_default(F.sum(count_col), 0).alias("rows_before"),
        count("*").alias("rows_after"),
    )
    return counts.withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))


def share_of_total(
    df: DataFrame, keys: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Return the row count per key and its percentage of all rows, ``pct``."""
    counts = checkpoint(df.groupBy(*keys).agg(count("*").alias(count_col)))
    return counts.withColumn(
        "pct", percent(count_col, counts.agg(F.sum(count_col)).scalar())
    )


def _safe_stddev(value: Column) -> Column:
    """Return the sample standard deviation, or infinity if the squares overflow."""
    return nanvl(stddev_samp(value), lit(math.inf))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column in a single pass: null and non-null counts, finite numeric stats and string min/max."""

    def profile_column(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        numeric_aggs = {
            "mean_value": avg,
            "stddev_value": _safe_stddev,
            "min_value": F.min,
            "max_value": F.max,
        }
        string_aggs = {"min_text": F.min, "max_text": F.max}
        is_numeric = isinstance(field.dataType, NumericType)
        is_string = isinstance(field.dataType, StringType)
        finite_value = finite_or_null(column.cast("double"))
        return record(
            column_name=lit(field.name),
            null_count=count("*") - count(column),
            value_count=count(column),
            **{
                name: agg(finite_value) if is_numeric else lit(None).cast("double")
                for name, agg in numeric_aggs.items()
            },
            **{
                name: agg(column) if is_string else lit(None).cast("string")
                for name, agg in string_aggs.items()
            },
        )

    return df.agg(array(*map(profile_column, df.schema)).alias("profiles")).select(
        inline("profiles")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Count the nulls in each column."""
    nulls = [
        record(column_name=lit(name), null_count=count_if(F.col(f"`{name}`").isNull()))
        for name in df.columns
    ]
    return df.agg(array(*nulls).alias("profiles")).select(inline("profiles"))


def exact_medians(
    df: DataFrame, measures: Mapping[str, ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median_value`` per group and non-empty ``measure``, averaging the one or two middle values.

    Spark's ``median`` collects every distinct value in a single task. This instead counts each value and locates
    the midpoint with a running total of the counts.
    """
    structs = [
        record(series=struct(*by, lit(name).alias("measure")), value=col)
        for name, col in measures.items()
    ]
    value_counts = (
        df.select(explode_structs(structs)).dropna().groupBy("series", "value").count()
    )
    cumulative = with_exclusive_running_total(
        value_counts, ["series", "value"], "count", "start"
    )
    cumulative = cumulative.withColumn("end", F.col("start") + F.col("count"))
    midpoints = cumulative.groupBy("series").agg(
        ((F.min("start") + F.max("end")) / 2).alias("middle")
    )
    median_rows = join_lookup(cumulative, midpoints, "series").filter(
        F.col("middle").between(F.col("start"), F.col("end"))
    )
    return (
        median_rows.groupBy("series")
        .agg(avg("value").alias("median_value"))
        .select("series.*", "median_value")
    )


def histogram(
    df: DataFrame, value: ColumnOrName, bins: int | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows in equal-width bins between each group's minimum and maximum. Empty bins are omitted.

    The maximum falls in the last bin, and a constant group has only bin 0. ``bins`` may be an expression
    on the grouping columns.
    """
    keyed = df.select(
        struct(lit(0).alias("_all"), *by).alias("group"),
        as_column(value).alias("value"),
    )
    value_counts = checkpoint(
        keyed.filter(F.col("value").isNotNull()).groupBy("group", "value").count()
    )
    ranges = value_counts.groupBy("group").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    joined = value_counts.join(broadcast_if_small(ranges), "group").select(
        "group.*", "value", "count", "low", "span"
    )

    bins = lit(bins)
    low = F.col("low")
    span = F.col("span").cast("double")
    raw_bin = floor(try_divide((F.col("value") - low).cast("double") * bins, span))
    binned = joined.groupBy(
        *by,
        "low",
        "span",
        least(or_default(raw_bin, 0), bins - 1).cast("int").alias("bin_no"),
    )
    return binned.agg(F.sum("count").alias("row_count")).select(
        *by,
        "bin_no",
        (low + F.col("bin_no") * span / bins).alias("bin_start"),
        (low + (F.col("bin_no") + 1) * span / bins).alias("bin_end"),
        "row_count",
    )
