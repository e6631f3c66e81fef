"""Product tables and rankings over cleaned events.

A product listed under several brands or category codes has one row per combination.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    when,
)

from emberline.functions.columns import explode_structs, first_match, or_default, record
from emberline.functions.numbers import percent
from emberline.operators.ranking import top_n_per_group
from emberline.operators.rows import dedup_by_key
from emberline.shop.events import funnel_counts, main_category, spent_cents

_PRODUCT_COLUMNS = ("product_id", "brand", "category_code")


def product_performance(events: DataFrame, min_views: int = 50) -> DataFrame:
    """Compute funnel counts, conversion rates and a performance class per product.

    Classes, in priority order: Star (conversion >= 5%), Good (>= 3%), Potential (views >= ``min_views``) and New.
    """
    product_stats = events.groupBy(*_PRODUCT_COLUMNS).agg(
        *funnel_counts(),
        avg("price").alias("avg_price"),
        count_distinct("user_id").alias("users")
    )
    conversion_pct = percent("purchases", "views")
    rules = {
        "Star": conversion_pct >= 5,
        "Good": conversion_pct >= 3,
        "Potential": col("views") >= min_views,
    }
    return product_stats.withColumns(
        {
            "conversion_pct": conversion_pct,
            "cart_pct": percent("carts", "views"),
            "cart_to_purchase_pct": percent("purchases", "carts"),
            "performance_class": first_match(rules, "New"),
        }
    )


def class_sizes(performance: DataFrame) -> DataFrame:
    return performance.groupBy("performance_class").agg(count("*").alias("products"))


def product_leaders(events: DataFrame, k: int = 10, min_views: int = 50) -> DataFrame:
    """Return the top ``k`` products by views, conversion rate and revenue in one pass over the events.

    The conversion ranking only includes products with at least ``min_views`` views. The revenue ranking rolls up
    category codes to their main category.
    """
    product_stats = events.groupBy(*_PRODUCT_COLUMNS).agg(
        *funnel_counts(), spent_cents().alias("cents")
    )
    category_by_ranking = {
        "viewed": "category_code",
        "converting": "category_code",
        "revenue": main_category("category_code"),
    }
    exploded_df = product_stats.select(
        "*",
        explode_structs(
            [
                record(board=lit(name), category=category)
                for name, category in category_by_ranking.items()
            ]
        ),
    )

    def select_by_ranking(
        views_expr: Column, conversion_expr: Column, revenue_expr: Column
    ) -> Column:
        ranking = col("board")
        return (
            when(ranking == "viewed", views_expr)
            .when(ranking == "converting", conversion_expr)
            .otherwise(revenue_expr)
        )

    eligible_df = exploded_df.filter(
        select_by_ranking(
            col("views") > 0, col("views") >= min_views, col("purchases") > 0
        )
    )
    views = F.sum("views")
    purchases = F.sum("purchases")
    ranking_metrics = eligible_df.groupBy(
        "board", "product_id", "brand", "category"
    ).agg(
        select_by_ranking(
            views.cast("double"), percent(purchases, views), F.sum("cents") / 100
        ).alias("metric"),
        select_by_ranking(views, views, purchases).alias("event_count"),
    )
    ranked_df = top_n_per_group(
        ranking_metrics,
        ["board"],
        [desc("metric"), "product_id", "brand", "category"],
        k,
    )
    return ranked_df.select(
        "board", "place", "product_id", "brand", "category", "metric", "event_count"
    )


def build_catalog(events: DataFrame) -> DataFrame:
    """Return each product's latest brand, category code and price, filling null or empty strings with ``Unknown``."""
    latest_events = dedup_by_key(
        events, ["product_id"], [desc("event_time"), "brand", "category_code", "price"]
    )
    string_columns = (
        or_default(nullif(name, lit("")), "Unknown").alias(name)
        for name in ("brand", "category_code")
    )
    return latest_events.select("product_id", *string_columns, "price")
