"""Tree heights from lines of the form ``point;district;genus;species;family;planted;height;girth;address``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit, rtrim

from emberline.functions.columns import or_default
from emberline.functions.numbers import (
    SCIENTIFIC_DECIMAL,
    finite_or_null,
    full_match_or_null,
)
from emberline.functions.text import trim_ascii
from emberline.plans.layout import evaluate_once
from emberline.sources.files import split_fields

DEFAULT_GENUS = "Autres"


def parse_register(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Parse the raw ``genus`` and the ``height`` (null if not numeric) from each line, skipping the ``header``.

    Trailing empty fields are treated as missing.
    """
    trimmed = lines.withColumn("line", rtrim("line", lit(";")))
    fields = split_fields(
        trimmed, ";", {"genus": 2, "height": 6}, header=header and header.rstrip(";")
    )
    parsed = evaluate_once(
        fields,
        height=full_match_or_null(trim_ascii("height"), SCIENTIFIC_DECIMAL).cast(
            "double"
        ),
    )
    return parsed.select(
        or_default("genus", DEFAULT_GENUS).alias("genus"),
        finite_or_null("height").alias("height"),
    )


def compute_mean_heights(trees: DataFrame) -> DataFrame:
    """Compute ``mean_height`` (nulls counted as 0) and ``mean_known_height`` (nulls excluded) per genus."""
    return trees.groupBy("genus").agg(
        count("*").alias("trees"),
        avg(or_default("height", 0.0)).alias("mean_height"),
        avg("height").alias("mean_known_height"),
    )
