"""File-based gazetteer ingestion jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.cities.gazetteer import (
    COORDINATES,
    validate_city_locations,
    validate_cities,
)
from emberline.cities.models import REGIONS, geo_clusters
from emberline.operators.aggregates import share_of_total
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.sources.files import scan_numbered_text
from emberline.sources.sinks import write_parquet


def load_gazetteer(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Validate UTF-8 or ISO-8859-1 text files, or a Parquet table of lines, and write the result to ``output/lines``.

    The ``verdicts`` report counts valid and rejected lines.
    """
    lines = write_parquet(
        validate_cities(scan_numbered_text(spark, source, encoding)),
        f"{output}/lines",
        overwrite,
    )
    return Study(
        lines, {"verdicts": share_of_total(lines, ["verdict"], "lines")}
    ).deliver(output, overwrite)


def load_regions(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    encoding: str = "UTF-8",
    k: int = REGIONS,
) -> DataFrame:
    """Load a quoted CSV gazetteer, deduplicate nearby cities and cluster them into ``k`` regions: one row per line.

    Reports: ``verdicts`` and clustering ``quality``. The ``cities`` table holds the deduplicated cities with their
    clusters and can be passed to the functions in :mod:`emberline.cities.models`.
    """
    lines = checkpoint(
        validate_city_locations(scan_numbered_text(spark, source, encoding))
    )
    is_kept = col("verdict") == "kept"
    clustering = geo_clusters(lines.filter(is_kept), k)
    result = checkpoint(
        lines.join(clustering.rows.drop("population", *COORDINATES), "line_id", "left")
    )
    reports = {
        "verdicts": share_of_total(lines, ["verdict"], "lines"),
        **clustering.reports,
    }
    return Study(
        result, reports, clustering.models, {"cities": result.filter(is_kept)}
    ).deliver(output, overwrite)
