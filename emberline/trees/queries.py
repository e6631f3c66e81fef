"""Queries over the ``tree_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.plans.lineage import new_scratch_path
from emberline.sources.tables import table_path
from emberline.trees.jobs import report_mean_heights


def mean_height(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the mean tree height per genus."""
    output = output or new_scratch_path(spark, "trees")
    return report_mean_heights(
        spark, table_path(data_dir, "tree_lines"), f"{output}/by_genus"
    )
