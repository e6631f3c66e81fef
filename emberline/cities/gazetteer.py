"""Parse cities from lines of the form ``country,city,accent_city,region,population,latitude,longitude``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    isnull,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from emberline.functions.columns import first_match
from emberline.functions.numbers import (
    PLAIN_DECIMAL,
    UNSIGNED_INTEGER,
    full_match_or_null,
)
from emberline.operators.ranking import with_row_index
from emberline.plans.layout import evaluate_once
from emberline.plans.lineage import checkpoint

NAME_FIELDS = ("country", "city", "accent_city", "region")
COORDINATES = ("latitude", "longitude")
# Matches a CSV field: either fully quoted with inner quotes doubled, or containing no quotes.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _parse_csv_fields() -> Column:
    """Parse ``line`` into an array of unquoted fields, or null if its CSV quoting is malformed."""
    well_formed_line = full_match_or_null(
        concat("line", lit(",")), f"(?:{_CSV_FIELD},)++"
    )
    fields = regexp_extract_all(well_formed_line, lit(f"({_CSV_FIELD}),"), 1)
    unquoted_fields = transform(
        fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1")
    )
    return when(col("line").contains('"'), unquoted_fields).otherwise(
        split("line", ",")
    )


def validate_cities(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Assign each ``line_id`` a ``verdict``: short, header, bad_population or valid. Invalid lines get null fields.

    Lines are split on every comma unless ``quoted`` enables CSV quoting, which adds the verdict bad_quotes. Coordinates
    that are not plain decimals become null. ``written_latitude`` and ``written_longitude`` preserve the original digits
    so they can be rounded without floating-point error.
    """
    fields = col("_fields")
    numeric_columns = {
        "population": full_match_or_null(trim(get(fields, 4)), UNSIGNED_INTEGER)
        .try_cast("int")
        .cast("bigint"),
        "written_latitude": full_match_or_null(trim(get(fields, 5)), PLAIN_DECIMAL),
        "written_longitude": full_match_or_null(trim(get(fields, 6)), PLAIN_DECIMAL),
    }
    split_lines = evaluate_once(
        lines, _fields=_parse_csv_fields() if quoted else split("line", ",")
    )
    parsed = evaluate_once(split_lines.drop("line"), **numeric_columns)
    checks = {
        "bad_quotes": lit(quoted) & fields.isNull(),
        "short": size(fields) < 7,
        "header": get(fields, 0).isin("Country", "country"),
        "valid": col("population") > 0,
    }
    output_columns = {
        **{name: get(fields, position) for position, name in enumerate(NAME_FIELDS)},
        "population": col("population"),
        **{name: col(f"written_{name}").cast("double") for name in COORDINATES},
        **{f"written_{name}": col(f"written_{name}") for name in COORDINATES},
    }
    return parsed.withColumn("verdict", first_match(checks, "bad_population")).select(
        "line_id",
        "verdict",
        *(
            when(col("verdict") == "valid", value).alias(name)
            for name, value in output_columns.items()
        ),
    )


def valid_cities(lines: DataFrame) -> DataFrame:
    return validate_cities(lines).filter(col("verdict") == "valid").drop("verdict")


def aggregate_grid_cells(
    cities: DataFrame, columns: Sequence[str], decimals: int = 1
) -> DataFrame:
    """Return each grid cell's ``cities`` count and the ``columns`` of its most populous city.

    Cells are keyed by both coordinates rounded to ``decimals`` places, half away from zero. A city with a missing
    coordinate gets its own cell. Population ties are broken by the lowest ``line_id``.
    """
    cell_keys = {
        f"_cell_{name}": coalesce(
            col(f"written_{name}").try_cast(f"decimal(18,{decimals})").cast("double"),
            name,
        )
        for name in COORDINATES
    }
    cell_keys["_unplaced"] = when(
        col("latitude").isNull() | col("longitude").isNull(), col("line_id")
    )
    largest = min_by(
        struct(*columns), struct(isnull("population"), -col("population"), "line_id")
    )
    cells = (
        cities.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(largest.alias("largest"), count("*").alias("cities"))
    )
    return cells.select("largest.*", "cities")


def geo_dedup(cities: DataFrame, decimals: int = 1) -> DataFrame:
    """Deduplicate cities, keeping the most populous per grid cell. See :func:`aggregate_grid_cells`."""
    return aggregate_grid_cells(cities, cities.columns, decimals).drop("cities")


def validate_city_locations(lines: DataFrame) -> DataFrame:
    """Parse lines as quoted CSV, validate their coordinates and deduplicate by grid cell.

    The ``verdict`` valid is replaced by no_coordinates, out_of_range, merged (into a larger neighbour) or kept. Only
    kept lines have a name, population and coordinates.
    """
    latitude, longitude = map(col, COORDINATES)
    rejection_rules = {
        "no_coordinates": latitude.isNull() | longitude.isNull(),
        "out_of_range": (F.abs(latitude) > 90) | (F.abs(longitude) > 180),
    }
    verdict = when(
        col("verdict") == "valid", first_match(rejection_rules, "merged")
    ).otherwise(col("verdict"))
    validated = checkpoint(
        validate_cities(lines, quoted=True).withColumn("verdict", verdict)
    )
    deduplicated = geo_dedup(validated.filter(col("verdict") == "merged"))
    deduplicated = deduplicated.select(
        "line_id", "accent_city", "population", *COORDINATES
    )
    joined = validated.select("line_id", "verdict").join(
        deduplicated, "line_id", "left"
    )
    return joined.withColumn(
        "verdict", when(col("population").isNotNull(), "kept").otherwise(col("verdict"))
    )


def with_city_ids(cities: DataFrame) -> DataFrame:
    """Assign consecutive zero-based city ids in ``line_id`` order."""
    indexed = with_row_index(
        cities.select("line_id", "accent_city"), ["line_id"], "city_id"
    )
    return indexed.select("line_id", "city_id", "accent_city")
