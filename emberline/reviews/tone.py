"""Sentiment analysis of cleaned reviews, compared with their star ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from emberline.operators.aggregates import correlation
from emberline.plans.lineage import checkpoint
from emberline.text.lexicon import text_polarity


def review_polarity(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute full-text ``polarity``, flagging positive one-star and negative five-star reviews as ``mismatch``."""
    score = col("score")
    polarity = col("polarity")
    polarity_df = text_polarity(reviews, ["review_id", "score"], "clean_text", lexicon)
    return polarity_df.withColumn(
        "mismatch",
        ((score == 1) & (polarity > 0.3)) | ((score == 5) & (polarity < -0.2)),
    )


def sentiment_alignment(polarity_df: DataFrame) -> DataFrame:
    """Return the mean polarity per score, with the overall score-polarity ``correlation`` on every row."""
    rollup_df = checkpoint(
        polarity_df.withColumn("stars", col("score"))
        .rollup("score")
        .agg(
            count("*").alias("review_count"),
            avg("polarity").alias("mean_polarity"),
            correlation("stars", "polarity").alias("correlation"),
        )
    )
    overall_correlation = (
        rollup_df.filter(col("score").isNull()).select("correlation").scalar()
    )
    return rollup_df.filter(col("score").isNotNull()).withColumn(
        "correlation", overall_correlation
    )
