"""Clean mortality rates to one row per area and add derived metrics."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, try_divide, when

from emberline.functions.numbers import bucketize, finite_or_null, eval_as_decimal
from emberline.operators.rows import dedup_by_key

# Each edge is the inclusive lower bound of the next risk level.
RISK_EDGES = (5, 10, 20)
RISK_LEVELS = ("Faible", "Modéré", "Élevé", "Très élevé")

LATEST_YEAR = "2021"
_RATE_COLUMN = re.compile(r"(both|female|male).*(\d{4})$", re.IGNORECASE)


def normalise_rate_columns(raw_df: DataFrame) -> DataFrame:
    """Normalise column names that contain a sex and end in a year, and replace non-finite rates with null.

    The latest year maps to ``rate``, ``male`` and ``female``; earlier years to ``rate_2020``, ``male_2019`` and so on.
    """
    rate_columns = []
    for name in raw_df.columns:
        if match := _RATE_COLUMN.search(name):
            sex, year = match.group(1).lower(), match.group(2)
            short_name = ("rate" if sex == "both" else sex) + (
                "" if year == LATEST_YEAR else f"_{year}"
            )
            rate_columns.append(
                finite_or_null(col(f"`{name}`").try_cast("double")).alias(short_name)
            )
    return raw_df.select(col("country").cast("string"), *rate_columns)


def drop_incomplete_rows(raw_df: DataFrame) -> DataFrame:
    """Normalise the rate columns and drop rows missing any of the latest year's three rates."""
    return normalise_rate_columns(raw_df).dropna(subset=["rate", "male", "female"])


def clean_areas(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate by country."""
    complete_df = drop_incomplete_rows(raw_df)
    return dedup_by_key(complete_df, ["country"], complete_df.columns[1:])


def decimal_difference(
    left_col: str, right_col: str, places: int | None = None
) -> Column:
    return eval_as_decimal(
        lambda left, right: left - right, left_col, right_col, places=places
    )


def enrich_areas(areas: DataFrame) -> DataFrame:
    """Add the gender gap and ratio, the change since 2019, the risk level and the trend.

    The trend is ``Hausse`` only for a strict increase, so an unchanged rate or a null 2019 rate gives ``Baisse``.
    """
    return areas.select(
        "country", "rate", "male", "female", "rate_2020", "rate_2019"
    ).withColumns(
        {
            "gender_gap": decimal_difference("male", "female", places=2),
            "gender_ratio": eval_as_decimal(try_divide, "male", "female", places=2),
            "rate_change": decimal_difference("rate", "rate_2019", places=2),
            "risk_level": bucketize("rate", RISK_EDGES, RISK_LEVELS),
            "trend": when(col("rate") > col("rate_2019"), "Hausse").otherwise("Baisse"),
        }
    )
