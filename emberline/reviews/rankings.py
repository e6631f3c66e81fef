"""Rankings and trends over cleaned reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    struct,
)

from emberline.functions.numbers import percent
from emberline.functions.times import format_month
from emberline.operators.joins import join_scalar
from emberline.operators.ranking import top_k
from emberline.plans.lineage import checkpoint


def _review_aggregates() -> list[Column]:
    return [count("*").alias("review_count"), avg("score").alias("mean_score")]


def top_products(reviews: DataFrame, min_reviews: int = 25, k: int = 15) -> DataFrame:
    """Return the ``k`` highest-rated products with at least ``min_reviews`` reviews.

    Scores of 4 and 5 count as positive, and scores of 1 and 2 as negative.
    """
    product_stats = reviews.groupBy("product_id").agg(
        *_review_aggregates(),
        count_if(col("score") >= 4).alias("positives"),
        count_if(col("score") <= 2).alias("negatives"),
    )
    sort_keys = [desc("mean_score"), desc("review_count"), "product_id"]
    positive_pct = (col("positives") * 100).cast("decimal(20,0)") / col("review_count")
    ranked_df = top_k(
        product_stats.filter(col("review_count") >= min_reviews), sort_keys, k
    )
    return ranked_df.withColumn("positive_pct", positive_pct.cast("decimal(5,2)"))


def top_authors(reviews: DataFrame, min_reviews: int = 15, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by review count. ``diversity_pct`` is 100 if each review is of a distinct product."""
    user_stats = reviews.groupBy("user_id").agg(
        *_review_aggregates(), count_distinct("product_id").alias("products")
    )
    ranked_df = top_k(
        user_stats.filter(col("review_count") >= min_reviews),
        [desc("review_count"), "user_id"],
        k,
    )
    return ranked_df.withColumn("diversity_pct", percent("products", "review_count"))


def monthly_trend(reviews: DataFrame) -> DataFrame:
    """Return review count and mean score per month, flagging the first, last and peak month (earliest on ties)."""
    month = col("review_month")
    monthly_stats = checkpoint(
        reviews.groupBy(format_month("review_date").alias("review_month")).agg(
            *_review_aggregates()
        )
    )
    month_by_flag = {
        "is_first": F.min(month),
        "is_last": F.max(month),
        "is_peak": min_by(month, struct(-col("review_count"), month)),
    }
    joined_df = join_scalar(
        monthly_stats,
        monthly_stats.agg(*(expr.alias(flag) for flag, expr in month_by_flag.items())),
    )
    return joined_df.withColumns({flag: month == col(flag) for flag in month_by_flag})
