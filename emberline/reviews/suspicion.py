"""Rules that flag cleaned reviews as potentially fake."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, when

from emberline.operators.aggregates import share_of_total
from emberline.plans.lineage import checkpoint


def suspicion_reason(min_text_length: int = 25, run_length: int = 16) -> Column:
    """Return the names of the rules a review matches, separated by ``|``, or an empty string if none match.

    ``TEXTE_TROP_COURT`` flags a score of 1 or 5 with very short text. ``CARACTERES_REPETES`` flags a long run of
    the same character.
    """
    rules = {
        "TEXTE_TROP_COURT": (col("text_length") < min_text_length)
        & col("score").isin(1, 5),
        "CARACTERES_REPETES": col("clean_text").rlike(rf"(.)\1{{{run_length - 1}}}"),
    }
    return concat_ws("|", *(when(condition, name) for name, condition in rules.items()))


def _with_suspicion_reason(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "review_id",
        "product_id",
        "user_id",
        "score",
        suspicion_reason().alias("reason"),
    )


def _count_reasons(labelled_df: DataFrame) -> DataFrame:
    reason_counts = share_of_total(
        labelled_df, ["reason"], "reason_count"
    ).withColumnRenamed("pct", "reason_pct")
    return reason_counts.filter(col("reason") != "")


def suspicion_reasons(reviews: DataFrame) -> DataFrame:
    """Return the count and percentage of all reviews flagged by each combination of rules."""
    return _count_reasons(_with_suspicion_reason(reviews))


def flag_suspicious(reviews: DataFrame) -> DataFrame:
    """Return the flagged reviews with their reason and its count and percentage.

    Two rules produce at most three distinct reasons, so the counts are small enough to broadcast.
    """
    labelled_df = checkpoint(_with_suspicion_reason(reviews))
    flagged_df = labelled_df.join(broadcast(_count_reasons(labelled_df)), "reason")
    return flagged_df.select(*labelled_df.columns, "reason_count", "reason_pct")
