"""File-based jobs for mortality rates."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.aggregates import row_count_summary, null_profile
from emberline.plans.study import Study
from emberline.rates.areas import (
    clean_areas,
    drop_incomplete_rows,
    enrich_areas,
    normalise_rate_columns,
)
from emberline.sources.exports import scan_parquet_or_csv
from emberline.sources.sinks import write_parquet


def load_areas(
    spark: SparkSession, source: str, output: str, overwrite: bool = False
) -> DataFrame:
    """Clean and enrich rates from CSV or Parquet and write them to ``output/areas``.

    The ``nulls`` report counts nulls per input column, and ``repeats`` counts the duplicate rows removed.
    """
    raw_df = scan_parquet_or_csv(spark, source, infer_types=True)
    areas = write_parquet(
        enrich_areas(clean_areas(raw_df)), f"{output}/areas", overwrite
    )
    reports = {
        "nulls": null_profile(normalise_rate_columns(raw_df)),
        "repeats": row_count_summary(drop_incomplete_rows(raw_df), areas),
    }
    return Study(areas, reports).deliver(output, overwrite)
