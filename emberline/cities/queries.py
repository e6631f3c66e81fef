"""City queries over the ``city_lines`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.cities import gazetteer, models, population
from emberline.cities.jobs import load_gazetteer, load_regions
from emberline.operators.aggregates import merged_row_count_summary, share_of_total
from emberline.plans.lineage import checkpoint, new_scratch_path
from emberline.plans.study import Study
from emberline.sources.tables import read_table, table_path


def _read_valid_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer.valid_cities(read_table(spark, data_dir, "city_lines"))


def _read_deduplicated_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer.geo_dedup(_read_valid_cities(spark, data_dir))


def validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the parsed city or the rejection reason for each line."""
    output = output or new_scratch_path(spark, "gazetteer")
    lines = load_gazetteer(spark, table_path(data_dir, "city_lines"), output, overwrite)
    return lines.drop("written_latitude", "written_longitude")


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and rejected lines by reason."""
    return share_of_total(
        gazetteer.validate_cities(read_table(spark, data_dir, "city_lines")),
        ["verdict"],
        "lines",
    )


def geo_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the most populous city in each 0.1-degree grid cell."""
    columns = [
        "line_id",
        "country",
        "accent_city",
        "population",
        *gazetteer.COORDINATES,
    ]
    cells = checkpoint(
        gazetteer.aggregate_grid_cells(_read_valid_cities(spark, data_dir), columns)
    )
    return Study(
        cells.drop("cities"), {"city_counts": merged_row_count_summary(cells, "cities")}
    ).deliver(output, overwrite)


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive integer ids to the deduplicated cities."""
    return gazetteer.with_city_ids(_read_deduplicated_cities(spark, data_dir))


def population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report population statistics and the largest cities, before and after deduplication."""
    return population.population_report(_read_valid_cities(spark, data_dir))


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cities by order of magnitude of population, before and after deduplication."""
    return population.size_histogram(_read_valid_cities(spark, data_dir))


def geo_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Group cities into six geographic clusters and rank the three largest in each."""
    return models.geo_clusters(_read_deduplicated_cities(spark, data_dir)).deliver(
        output, overwrite
    )


def csv_to_regions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Parse each line as quoted CSV and return its city's region or the reason it was excluded."""
    output = output or new_scratch_path(spark, "regions")
    return load_regions(spark, table_path(data_dir, "city_lines"), output, overwrite)


def population_regression(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict each city's log population from its location."""
    return models.population_regression(
        _read_deduplicated_cities(spark, data_dir)
    ).deliver(output, overwrite)


def large_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Predict from its location whether each city has a population of at least 100,000."""
    return models.large_city_classifier(
        _read_deduplicated_cities(spark, data_dir)
    ).deliver(output, overwrite)


def tuned_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Report the large-city classifier's cross-validated accuracy for four hyperparameter combinations."""
    return models.tune_large_city_classifier(
        _read_deduplicated_cities(spark, data_dir)
    ).deliver(output, overwrite)
