"""Jobs that read log lines from a text file, directory tree or Parquet table and write count reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.logs import counts, parsing
from emberline.plans.concurrency import run_concurrently
from emberline.plans.lineage import checkpoint
from emberline.sources.files import scan_text
from emberline.sources.sinks import write_counts_text


def _write_grain_reports(
    counts_df: DataFrame,
    sort_keys: Mapping[str, str],
    style: str,
    output: str,
    overwrite: bool,
) -> DataFrame:
    """Write ``output/by_GRAIN`` for each grain, ordered by its column in ``sort_keys``, and return the counts."""
    counts_df = checkpoint(counts_df)

    def write_report(grain: str, sort_key: str) -> None:
        # A grain has at most one row per minute of a year, so it fits in a single sorted file.
        report_df = (
            counts_df.filter(col("grain") == grain)
            .coalesce(1)
            .sortWithinPartitions(sort_key)
        )
        write_counts_text(
            report_df, "bucket", "line_count", f"{output}/by_{grain}", style, overwrite
        )

    run_concurrently(
        counts_df.sparkSession,
        [partial(write_report, *report_args) for report_args in sort_keys.items()],
    )
    return counts_df


def report_activity(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Count well-formed lines per minute, hour and level, and write the minute counts in time order."""
    counts_df = counts.summarise_activity(
        parsing.parse_strict(scan_text(spark, source))
    )
    return _write_grain_reports(
        counts_df, {"minute": "bucket"}, "tuple", output, overwrite
    )


def count_every_line(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Count lines of any format, writing hours in time order and levels and minutes by descending count."""
    counts_df = counts.lenient_counts(parsing.parse_lenient(scan_text(spark, source)))
    sort_keys = {"level": "busy_rank", "hour": "bucket", "minute": "busy_rank"}
    return _write_grain_reports(counts_df, sort_keys, "colon", output, overwrite)


def count_by_calendar(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    year: int = 2023,
) -> DataFrame:
    """Count lines per calendar minute, hour and level, and write the minute and hour counts in time order."""
    counts_df = counts.dated_counts(parsing.parse_dated(scan_text(spark, source)), year)
    return _write_grain_reports(
        counts_df, {"minute": "bucket", "hour": "bucket"}, "tuple", output, overwrite
    )
