"""Sales and activity reports over cleaned events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    percentile_approx,
    repeat,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from emberline.functions.columns import or_default
from emberline.functions.numbers import percent, safe_divide
from emberline.operators.aggregates import pivot_counts
from emberline.operators.ranking import top_k
from emberline.plans.lineage import checkpoint
from emberline.shop.events import funnel_counts, is_purchase, revenue

WEEKDAYS = {"sun": 1, "mon": 2, "tue": 3, "wed": 4, "thu": 5, "fri": 6, "sat": 7}
# 24 hours, plus one row for events with a null timestamp.
_MAX_HOURLY_ROWS = 25


def compute_kpis(events: DataFrame) -> DataFrame:
    """Compute one row of sales KPIs in a single pass. Abandonment is negative when orders outnumber carts."""
    buyer_count = count_distinct(when(is_purchase(), col("user_id")))
    totals = events.agg(
        *funnel_counts(), revenue().alias("revenue"), buyer_count.alias("buyers")
    )
    return totals.withColumnRenamed("purchases", "orders").withColumns(
        {
            "avg_order_value": safe_divide("revenue", "orders"),
            "conversion_pct": percent("orders", "views"),
            "abandonment_pct": percent(col("carts") - col("orders"), "carts"),
        }
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count events and distinct users per event type, regardless of event order."""
    return events.groupBy("event_type").agg(
        count("*").alias("event_count"), count_distinct("user_id").alias("users")
    )


def _category_or_unknown() -> Column:
    return or_default("main_category", "Unknown").alias("main_category")


def category_report(events: DataFrame) -> DataFrame:
    """Compute price statistics, orders, revenue and revenue share per main category."""
    category_stats = checkpoint(
        events.groupBy(_category_or_unknown()).agg(
            count("*").alias("event_count"),
            avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_if(is_purchase()).alias("orders"),
            revenue().alias("revenue"),
        )
    )
    return category_stats.withColumn(
        "revenue_pct", percent("revenue", category_stats.agg(F.sum("revenue")).scalar())
    )


def approximate_median_prices(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate median price per main category with a mergeable sketch; ``rank_error`` bounds relative rank error."""
    median = percentile_approx("price", 0.5, round(1 / rank_error))
    return events.groupBy(_category_or_unknown()).agg(
        count("*").alias("event_count"), median.alias("median_price")
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Return event counts by type and revenue for each day of the month, aggregated across months."""
    event_types = {
        "views": "view",
        "carts": "cart",
        "removals": "remove_from_cart",
        "purchases": "purchase",
    }
    other_count = count("*") - count_if(col("event_type").isin(*event_types.values()))
    return events.groupBy("day_of_month").agg(
        *pivot_counts("event_type", event_types),
        other_count.alias("others"),
        revenue().alias("revenue")
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Count events by type and by weekday for each hour of the day; ``busy_rank`` 1 is the peak hour."""
    hourly_counts = events.groupBy("event_hour").agg(
        count("*").alias("event_count"),
        *funnel_counts(),
        *pivot_counts("day_of_week", WEEKDAYS)
    )
    sort_order = [desc("event_count"), asc_nulls_last("event_hour")]
    return top_k(hourly_counts, sort_order, _MAX_HOURLY_ROWS, "busy_rank").select(
        *hourly_counts.columns, "busy_rank"
    )


def basket_lines(events: DataFrame) -> DataFrame:
    """Return the ``quantity`` purchased per session and product. Null sessions are grouped as one session."""
    return (
        events.filter(is_purchase())
        .groupBy("user_session", "product_id")
        .agg(count("*").alias("quantity"))
    )


def build_baskets(events: DataFrame) -> DataFrame:
    """Return sorted, comma-separated product IDs, including duplicates, for each session with multiple purchases.

    The aggregation collects one entry per distinct product, regardless of purchase count; duplicates are expanded only
    in the output string. Use :func:`basket_lines` if that string could be too large for a single value.
    """
    sessions = (
        basket_lines(events)
        .groupBy("user_session")
        .agg(
            F.sum("quantity").alias("item_count"),
            sort_array(collect_list(struct("product_id", "quantity"))).alias("lines"),
        )
    )
    repeated_ids = transform(
        "lines",
        lambda line: repeat(
            concat(lit(","), line["product_id"].cast("string")), line["quantity"]
        ),
    )
    return sessions.filter(col("item_count") > 1).select(
        "user_session",
        "item_count",
        substr(array_join(repeated_ids, ""), lit(2)).alias("products"),
    )
