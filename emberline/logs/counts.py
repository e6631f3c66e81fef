"""Count aggregations over parsed log lines.

Lines are counted once at the finest grain, then rolled up to coarser grains. Each grain has at most one row per
minute and level regardless of log volume, so window partitions by grain stay small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    substring,
    try_divide,
    when,
)

from emberline.functions.columns import (
    ColumnOrName,
    explode_structs,
    or_default,
    record,
    map_values,
)
from emberline.functions.numbers import percent
from emberline.functions.times import format_timestamp
from emberline.logs.parsing import LEVEL_NAMES, UNKNOWN, calendar_minute, parse_strict
from emberline.operators.ranking import top_n_per_group


def _count_lines(parsed_df: DataFrame, *keys: str) -> DataFrame:
    return parsed_df.groupBy(*keys).agg(count("*").alias("line_count"))


def _roll_up(
    counts_df: DataFrame,
    buckets: Mapping[str, ColumnOrName],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    grains = explode_structs(
        [record(grain=lit(grain), bucket=bucket) for grain, bucket in buckets.items()]
    )
    bucketed_df = counts_df.select(grains, *group_keys, "line_count").filter(
        col("bucket").isNotNull()
    )
    return bucketed_df.groupBy("grain", "bucket", *group_keys).agg(
        F.sum("line_count").alias("line_count")
    )


def _extract_hour(minute_column: str) -> Column:
    return substring(minute_column, 1, 2)


def summarise_activity(strict_df: DataFrame) -> DataFrame:
    """Compute line counts and percentages by minute, hour, level name and (minute, level), across all days."""
    buckets = {
        "minute": "log_minute",
        "hour": _extract_hour("log_minute"),
        "level": map_values("log_level", LEVEL_NAMES),
        "minute_level": concat_ws(" ", "log_minute", "log_level"),
    }
    counts_df = _roll_up(_count_lines(strict_df, "log_minute", "log_level"), buckets)
    return counts_df.withColumn(
        "pct",
        percent("line_count", F.sum("line_count").over(Window.partitionBy("grain"))),
    )


def top_sources(strict_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` tags and top ``k`` processes by line count."""
    sources_df = _roll_up(
        _count_lines(strict_df, "tag", "pid"), {"tag": "tag", "pid": "pid"}
    ).toDF("kind", "source", "line_count")
    ranked_df = top_n_per_group(sources_df, ["kind"], [desc("line_count"), "source"], k)
    return ranked_df.select("kind", "place", "source", "line_count")


def summarise_logs(lines: DataFrame) -> DataFrame:
    """Summarise raw lines in one row: total and parsed line counts, and distinct minutes, processes and tags."""
    distinct_columns = {
        "minute_count": "log_minute",
        "pid_count": "pid",
        "tag_count": "tag",
    }
    totals_df = _count_lines(
        parse_strict(lines, keep_others=True), *distinct_columns.values()
    ).agg(
        or_default(F.sum("line_count"), 0).alias("total_lines"),
        or_default(
            F.sum(when(col("log_minute").isNotNull(), col("line_count"))), 0
        ).alias("parsed_lines"),
        *(
            count_distinct(column).alias(name)
            for name, column in distinct_columns.items()
        ),
    )
    return totals_df.withColumn(
        "lines_per_minute", try_divide("parsed_lines", "minute_count")
    )


def time_level_counts(parsed_df: DataFrame) -> DataFrame:
    """Count lines by level per minute and hour. Level ``ALL`` covers every timestamped line, even without a level."""
    groupings = [
        record(minute="log_minute", log_level=lit("ALL")),
        record(minute="level_minute", log_level="log_level"),
    ]
    counts_df = _count_lines(
        parsed_df, "log_minute", "level_minute", "log_level"
    ).select(explode_structs(groupings), "line_count")
    return _roll_up(
        counts_df, {"minute": "minute", "hour": _extract_hour("minute")}, ["log_level"]
    )


def dated_counts(dated_df: DataFrame, year: int = 2023) -> DataFrame:
    """Count lines per calendar minute, calendar hour and level. Level counts include lines with invalid timestamps."""
    timestamp = format_timestamp(calendar_minute(year))
    buckets = {
        "minute": substring(timestamp, 1, 16),
        "hour": substring(timestamp, 1, 13),
        "level": "log_level",
    }
    return _roll_up(
        _count_lines(dated_df, "log_day", "log_minute", "log_level"), buckets
    )


def _lenient_time_buckets() -> dict[str, ColumnOrName]:
    hour_bucket = when(col("log_minute") == UNKNOWN, UNKNOWN).otherwise(
        concat(_extract_hour("log_minute"), lit(":00"))
    )
    return {"minute": "log_minute", "hour": hour_bucket}


def lenient_counts(lenient_df: DataFrame) -> DataFrame:
    """Count every line at each of the level, hour and minute grains. ``busy_rank`` 1 is a grain's highest count."""
    counts_df = _roll_up(
        _count_lines(lenient_df, "log_minute", "log_level"),
        {"level": "log_level", **_lenient_time_buckets()},
    )
    rank_window = Window.partitionBy("grain").orderBy(desc("line_count"), "bucket")
    return counts_df.withColumn("busy_rank", row_number().over(rank_window))


def rate_stats(lenient_df: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum line count per minute and per hour, over non-empty buckets."""
    return (
        _roll_up(_count_lines(lenient_df, "log_minute"), _lenient_time_buckets())
        .groupBy("grain")
        .agg(
            count("*").alias("buckets"),
            avg("line_count").alias("mean_lines"),
            F.min("line_count").alias("min_lines"),
            F.max("line_count").alias("max_lines"),
        )
    )
