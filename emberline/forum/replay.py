"""Deduplicate replayed posts and track how their metrics have changed since first publication."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, try_subtract

from emberline.forum.publishing import filter_successful_fetches
from emberline.forum.records import decode, tidy
from emberline.operators.joins import salted_join

METRICS = ("score", "num_comments", "upvote_ratio")

_TEXT_FIELDS = ("title", "community", "community_id", "created_utc", "permalink")
_POSITION_COLUMNS = ("partition_no", "offset_no", "arrived_at")


def deduplicate_posts(messages: DataFrame) -> DataFrame:
    """Return the earliest replayed record per post id, with unmodified text fields and a message count in ``copies``."""
    records = tidy(decode(messages, METRICS, verbatim=["id", *_TEXT_FIELDS]), METRICS)
    earliest = min_by(
        struct(*_POSITION_COLUMNS, *_TEXT_FIELDS, *METRICS),
        struct("arrived_at", "partition_no", "offset_no"),
    )
    posts = (
        records.filter(col("id") != "")
        .groupBy("id")
        .agg(earliest.alias("first"), count("*").alias("copies"))
    )
    return posts.select("id", "first.*", "copies")


def attach_posts(thread_fetches: DataFrame, posts: DataFrame) -> DataFrame:
    """Join thread fetches to published posts, adding the text fields and the ``original_`` and ``updated_`` metrics.

    ``score_growth`` is null if either score is missing or the difference overflows a 64-bit integer.
    """
    updated = thread_fetches.select(
        "fetch_id",
        "post_id",
        "fetched_at",
        "comments",
        *(col(name).alias(f"updated_{name}") for name in METRICS),
    )
    original = posts.select(
        "id", *_TEXT_FIELDS, *(col(name).alias(f"original_{name}") for name in METRICS)
    )
    joined = salted_join(updated, original, "post_id", "id", spread_by=["fetch_id"])
    return joined.withColumn(
        "score_growth", try_subtract("updated_score", "original_score")
    )


def metric_updates(posts: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return original and updated metrics for each successful thread fetch of a post from :func:`deduplicate_posts`."""
    return attach_posts(filter_successful_fetches(fetches, "thread"), posts).select(
        "fetch_id",
        "post_id",
        *(f"{prefix}_{name}" for prefix in ("original", "updated") for name in METRICS),
        "score_growth",
        col("fetched_at").alias("updated_at"),
    )
