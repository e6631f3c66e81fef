"""Log queries over the ``device_logs`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.logs import counts, jobs, parsing
from emberline.plans.lineage import new_scratch_path
from emberline.sources.tables import read_table, table_path

_TABLE = "device_logs"


def parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute, hour, level, process id and tag of every well-formed line."""
    return parsing.parse_strict(read_table(spark, data_dir, _TABLE)).drop(
        "log_file", "line"
    )


def activity_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count well-formed lines per minute, hour and level."""
    return jobs.report_activity(
        spark,
        table_path(data_dir, _TABLE),
        output or new_scratch_path(spark, "log-activity"),
    )


def lenient_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines of any format per level, hour and minute."""
    return jobs.count_every_line(
        spark,
        table_path(data_dir, _TABLE),
        output or new_scratch_path(spark, "log-counts"),
    )


def dated_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count lines per calendar minute, calendar hour and level, including the fatal level."""
    return jobs.count_by_calendar(
        spark,
        table_path(data_dir, _TABLE),
        output or new_scratch_path(spark, "log-calendar"),
    )


def time_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines by level per minute and hour, matching the timestamp anywhere in the line."""
    return counts.time_level_counts(
        parsing.parse_search(read_table(spark, data_dir, _TABLE))
    )


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tags and top ten processes by line count."""
    return counts.top_sources(parse_strict(spark, data_dir))


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise parsed lines, distinct minutes, processes and tags, and lines per minute."""
    return counts.summarise_logs(read_table(spark, data_dir, _TABLE))


def rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum logging rate per minute and per hour."""
    return counts.rate_stats(parsing.parse_lenient(read_table(spark, data_dir, _TABLE)))
