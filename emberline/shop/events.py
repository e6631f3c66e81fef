"""Clickstream cleaning and column expressions shared by all shop reports.

An order is a single purchase event for one item. Duplicate rows are counted separately.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    dayofweek,
    hour,
    month,
    substring_index,
    when,
)

from emberline.functions.columns import ColumnOrName, or_default
from emberline.functions.numbers import cents, is_finite
from emberline.operators.aggregates import pivot_counts

FUNNEL_STEPS = {"views": "view", "carts": "cart", "purchases": "purchase"}


def main_category(category_code: ColumnOrName) -> Column:
    return substring_index(category_code, ".", 1)


def is_purchase() -> Column:
    return col("event_type") == "purchase"


def funnel_counts() -> list[Column]:
    """Return aggregate expressions that count ``views``, ``carts`` and ``purchases``."""
    return pivot_counts("event_type", FUNNEL_STEPS)


def revenue() -> Column:
    """Sum purchase prices, defaulting to 0 when there are no purchases."""
    return or_default(F.sum(when(is_purchase(), col("price"))), 0.0)


def spent_cents() -> Column:
    """Sum purchase prices in whole cents, for rankings and thresholds that must be exact to the cent."""
    return F.sum(when(is_purchase(), cents("price")))


def _drop_null_ids(events: DataFrame) -> DataFrame:
    return events.filter(col("user_id").isNotNull() & col("product_id").isNotNull())


def clean_events(events: DataFrame) -> DataFrame:
    """Keep events with non-null user and product IDs and a finite positive price; add date parts and main category."""
    return (
        _drop_null_ids(events)
        .filter((col("price") > 0) & is_finite("price"))
        .withColumns(
            {
                "event_hour": hour("event_time"),
                "day_of_week": dayofweek("event_time"),
                "day_of_month": dayofmonth("event_time"),
                "event_month": month("event_time"),
                "main_category": main_category("category_code"),
            }
        )
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Drop events with a null user or product ID and remove exact duplicates."""
    return _drop_null_ids(events).distinct()


def interaction_totals(events: DataFrame) -> DataFrame:
    """Return the event count, total price and mean price per user, product and event type."""
    return events.groupBy("user_id", "product_id", "event_type").agg(
        count("*").alias("event_count"),
        F.sum("price").alias("total_price"),
        (F.sum("price") / count("*")).alias("avg_price"),
    )
