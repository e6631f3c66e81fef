"""E-commerce analytics queries over the ``shop_events`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.aggregates import profile_columns
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.shop import affinity, customers, events, products, recommendations, sales
from emberline.sources.tables import read_table


def events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events enriched with calendar fields and the main category."""
    return events.clean_events(read_table(spark, data_dir, "shop_events"))


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with non-null user and product IDs."""
    return events.deduplicate_events(read_table(spark, data_dir, "shop_events"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw clickstream column: null count, mean, standard deviation and range."""
    return profile_columns(read_table(spark, data_dir, "shop_events"))


def interaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts and prices by user, product and event type."""
    return events.interaction_totals(events_clean(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, orders, buyers, average order value, and conversion and cart abandonment rates."""
    return sales.compute_kpis(events_clean(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users at each funnel stage."""
    return sales.funnel(events_clean(spark, data_dir))


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices, sales and revenue share by main category."""
    return sales.category_report(events_clean(spark, data_dir))


def price_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median price per main category."""
    return sales.approximate_median_prices(events_clean(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts by type and revenue for each day of the month."""
    return sales.daily_activity(events_clean(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hours of the day by event count, with breakdowns by event type and weekday."""
    return sales.hourly_activity(events_clean(spark, data_dir))


def session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products purchased in each session with more than one purchase."""
    return sales.build_baskets(events_clean(spark, data_dir))


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity purchased per session and product."""
    return sales.basket_lines(events_clean(spark, data_dir))


def bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Return product pairs frequently purchased in the same session, with support, confidence and lift."""
    return affinity.compute_association_rules(
        events_clean(spark, data_dir), min_baskets
    )


def product_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compute funnel counts, conversion rates and a performance class per product."""
    performance_df = checkpoint(
        products.product_performance(events_clean(spark, data_dir))
    )
    return Study(
        performance_df, {"class_sizes": products.class_sizes(performance_df)}
    ).deliver(output, overwrite)


def product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products in each performance class."""
    return products.class_sizes(
        products.product_performance(events_clean(spark, data_dir))
    )


def product_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by each of views, conversion rate and revenue."""
    return products.product_leaders(events_clean(spark, data_dir))


def user_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural metrics per user."""
    return customers.user_metrics(events_clean(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five users by total spend."""
    return customers.top_spenders(events_clean(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment buyers using fixed recency, frequency and monetary (RFM) thresholds."""
    return customers.rfm_rule_segments(
        customers.rfm_metrics(events_clean(spark, data_dir))
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue by RFM segment."""
    return customers.rfm_segment_profile(rfm_segments(spark, data_dir))


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's exact recency, frequency and monetary quartiles."""
    return customers.rfm_quartile_segments(
        customers.rfm_metrics(events_clean(spark, data_dir))
    )


def churn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count and spend at risk of churn."""
    return customers.rfm_churn_exposure(rfm_quartiles(spark, data_dir))


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Assign each user to one of four behavioural clusters."""
    return customers.cluster_users(user_metrics(spark, data_dir)).deliver(
        output, overwrite
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size and typical behaviour of each of the four user clusters."""
    return customers.cluster_users(user_metrics(spark, data_dir)).reports["profile"]


def cluster_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clustering cost and silhouette score for 2 to 10 user clusters."""
    return customers.sweep_user_clusters(user_metrics(spark, data_dir))


def action_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an implicit-feedback rating per user and product."""
    return recommendations.ratings_from_actions(events_clean(spark, data_dir))


def price_rating_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return actual and predicted price-based ratings for purchases."""
    return recommendations.predict_price_ratings(events_clean(spark, data_dir)).deliver(
        output, overwrite
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Recommend the top ten products for each user."""
    return recommendations.recommend_products(events_clean(spark, data_dir)).deliver(
        output, overwrite
    )


def recommend_users(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Recommend the top ten users for each product."""
    return recommendations.recommend_users(events_clean(spark, data_dir)).deliver(
        output, overwrite
    )


def top_spender_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products, with catalog attributes, for each of the top five spenders."""
    return recommendations.recommend_for_top_spenders(events_clean(spark, data_dir))
