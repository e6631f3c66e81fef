"""Product recommendations from cleaned events."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, monotonically_increasing_id

from emberline.functions.columns import map_values
from emberline.functions.numbers import bucketize
from emberline.ml.factorisation import fit_factors
from emberline.ml.metrics import regression_metrics
from emberline.ml.splits import held_out_rows, split_random, training_rows
from emberline.operators.joins import broadcast_if_small
from emberline.plans.concurrency import run_concurrently
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.shop.customers import top_spenders
from emberline.shop.events import is_purchase
from emberline.shop.products import build_catalog

# Implicit-feedback weight per event type, and the exclusive lower price bounds for ratings 2 to 5.
ACTION_WEIGHTS = {"view": 1, "cart": 2, "purchase": 3}
RATING_PRICE_EDGES = (50, 200, 500, 1000)


def ratings_from_actions(events: DataFrame) -> DataFrame:
    """Sum action weights into one ``rating`` per user and product."""
    return events.groupBy("user_id", "product_id").agg(
        F.sum(map_values("event_type", ACTION_WEIGHTS, 0)).alias("rating")
    )


def ratings_from_price(events: DataFrame) -> DataFrame:
    """Return purchases with the price bucketed into a ``rating`` from 1 (cheapest) to 5."""
    return events.filter(is_purchase()).withColumn(
        "rating", bucketize("price", RATING_PRICE_EDGES, range(1, 6), closed="right")
    )


def predict_price_ratings(
    events: DataFrame, k: int = 10, merge_repeats: bool = False
) -> Study:
    """Fit a non-negative matrix factorisation on a training split of price ratings and score all purchases.

    By default, each training purchase is a separate sample. With ``merge_repeats``, training ratings are averaged per
    user and product, so that frequently repeated purchases neither dominate the fit nor cause task skew.

    The ``held_out_error`` report covers held-out purchases whose user and product appear in the training set. The
    ``offers`` table contains the top ``k`` recommendations for each user in the training set.
    """
    purchases = split_random(
        ratings_from_price(events),
        ["user_id", "product_id", "event_time", "user_session", "price"],
    )
    # A unique ID lets joins distribute duplicate purchases across partitions. Checkpointing keeps the IDs stable.
    purchase_id = monotonically_increasing_id().alias("purchase_no")
    ratings = checkpoint(
        purchases.select("user_id", "product_id", "rating", "held_out", purchase_id)
    )
    train_df = training_rows(ratings)
    if merge_repeats:
        train_df = checkpoint(
            train_df.groupBy("user_id", "product_id").agg(avg("rating").alias("rating"))
        )
    model = fit_factors(train_df, implicit=False, nonnegative=True)
    predictions = checkpoint(model.predict(ratings).drop("purchase_no"))
    reports = {
        "held_out_error": regression_metrics(
            held_out_rows(predictions), "rating", "prediction"
        )
    }
    return Study(
        predictions,
        reports,
        {"factors": model},
        {"offers": model.recommend_products(k)},
    )


def held_out_error(ratings: DataFrame) -> DataFrame:
    """Evaluate an implicit-feedback model on a 20% holdout of ratings, excluding cold-start users and products."""
    split_df = split_random(ratings, ["user_id", "product_id"])
    model = fit_factors(training_rows(split_df), implicit=True)
    return regression_metrics(
        model.predict(held_out_rows(split_df)), "rating", "prediction"
    )


def recommend_products(events: DataFrame, k: int = 10) -> Study:
    """Recommend the top ``k`` products per user from all actions; report ``held_out_error`` from a separate model."""
    ratings = checkpoint(ratings_from_actions(events))
    training_jobs = [
        partial(fit_factors, ratings, implicit=True),
        partial(held_out_error, ratings),
    ]
    model, error_metrics = run_concurrently(events.sparkSession, training_jobs)
    return Study(
        model.recommend_products(k),
        {"held_out_error": error_metrics},
        {"factors": model},
    )


def recommend_users(events: DataFrame, k: int = 10) -> Study:
    """Recommend the top ``k`` users per product and report the model's ``coverage``."""
    model = fit_factors(checkpoint(ratings_from_actions(events)), implicit=True)
    return Study(
        model.recommend_users(k), {"coverage": model.coverage()}, {"factors": model}
    )


def recommend_for_top_spenders(
    events: DataFrame, num_spenders: int = 5, k: int = 5
) -> DataFrame:
    """Recommend the top ``k`` products for each top spender, with brand, category code and price."""
    top_users = checkpoint(
        top_spenders(events, num_spenders).select("user_id", "spend")
    )
    model = fit_factors(checkpoint(ratings_from_actions(events)), implicit=True)
    recommendations = checkpoint(
        model.recommend_products(k, top_users).join(top_users, "user_id")
    )
    product_events = events.join(
        broadcast_if_small(recommendations.select("product_id")),
        "product_id",
        "left_semi",
    )
    return recommendations.join(build_catalog(product_events), "product_id").select(
        "user_id",
        "place",
        "spend",
        "product_id",
        "score",
        "brand",
        "category_code",
        "price",
    )
