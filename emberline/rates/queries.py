"""Rate queries over the ``area_rates`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import aggregates
from emberline.plans.lineage import new_scratch_path
from emberline.rates import models, summaries
from emberline.rates.areas import clean_areas, enrich_areas, normalise_rate_columns
from emberline.rates.jobs import load_areas
from emberline.sources.tables import read_table, table_path


def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_areas(clean_areas(read_table(spark, data_dir, "area_rates")))


def clean_enrich(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each area's rates, gender gap, gender ratio, rate change and risk level."""
    return load_areas(
        spark,
        table_path(data_dir, "area_rates"),
        output or new_scratch_path(spark, "areas"),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each input column."""
    return aggregates.null_profile(
        normalise_rate_columns(read_table(spark, data_dir, "area_rates"))
    )


def level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise areas by risk level."""
    return summaries.level_summary(_areas(spark, data_dir))


def rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by highest and lowest rate, largest gender gap, and largest rate increase and decrease."""
    return summaries.rankings(_areas(spark, data_dir))


def distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics for the rates, including exact medians."""
    return summaries.distribution(_areas(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas in each of 25 equal-width rate bins."""
    return aggregates.histogram(_areas(spark, data_dir), "rate", 25).withColumnRenamed(
        "row_count", "areas"
    )


def clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Assign each area to one of four clusters based on its rates."""
    return models.cluster_areas(_areas(spark, data_dir)).deliver(output, overwrite)


def linear_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict each area's overall rate from its male and female rates."""
    return models.fit_linear_model(_areas(spark, data_dir)).deliver(output, overwrite)


def level_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict each area's risk level from its historical and per-sex rates."""
    return models.fit_level_classifier(_areas(spark, data_dir)).deliver(
        output, overwrite
    )


def level_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the risk level classifier."""
    return models.fit_level_classifier(_areas(spark, data_dir)).reports["importances"]
