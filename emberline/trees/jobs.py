"""File-based jobs for tree data."""

from pyspark.sql import DataFrame, SparkSession

from emberline.plans.lineage import checkpoint
from emberline.sources.files import scan_text
from emberline.sources.sinks import write_counts_text
from emberline.trees.heights import compute_mean_heights, parse_register


def report_mean_heights(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    header: str | None = None,
) -> DataFrame:
    """Read a tree register from a file or directory (recursively) and write the mean height per genus as TSV."""
    mean_heights = checkpoint(
        compute_mean_heights(parse_register(scan_text(spark, source), header))
    )
    write_counts_text(
        mean_heights.sortWithinPartitions("genus"),
        "genus",
        "mean_height",
        output,
        "tab",
        overwrite,
    )
    return mean_heights
