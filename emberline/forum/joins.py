"""Joins between cleaned posts, comments and updates, read from the data lake or directly from messages.

Only non-empty ids match. Duplicate records are kept, so joins can fan out. A single post may account for a large share
of all comments, updates or duplicates, so both sides are salted to mitigate skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, nullif, xxhash64

from emberline.functions.times import parse_iso
from emberline.operators.joins import join_with_suffixes, salted_join
from emberline.operators.rows import dedup_by_key
from emberline.sources.lake import DATE_PARTITION_COLUMNS, RECORD_NO
from emberline.streaming.brokers import ARRIVAL_ORDER, MESSAGE_ID

UPDATED_METRICS = (
    "updated_score",
    "updated_num_comments",
    "updated_upvote_ratio",
    "score_growth",
)
POST_CONTEXT = {
    "id": "p_id",
    "title": "post_title_orig",
    "score": "post_score",
    "community": "post_community",
    "media_type": "post_media_type",
    "has_media": "post_has_media",
}


def _copy_no(records: DataFrame) -> Column:
    """Hash each record's position in the lake or broker log to distinguish exact duplicates."""
    position_columns = [
        name for name in (RECORD_NO, *MESSAGE_ID) if name in records.columns
    ]
    return xxhash64(*(position_columns or records.columns)).alias("_copy_no")


def _left_join_by_id(
    left: DataFrame, left_key: str, right: DataFrame, right_columns: list[Column]
) -> DataFrame:
    projected = right.select(
        nullif("id", lit("")).alias("_other_id"), _copy_no(right), *right_columns
    )
    joined = salted_join(
        left, projected, left_key, "_other_id", "left", [_copy_no(left)], ["_copy_no"]
    )
    return joined.drop("_other_id", "_copy_no")


def posts_with_updates(
    posts: DataFrame, updates: DataFrame, latest_only: bool = False
) -> DataFrame:
    """Left join posts to the metrics of all their updates, or only the latest. Unmatched posts get null metrics.

    The latest is chosen by timezone-aware ``updated_at``. Unparseable timestamps sort last; arrival order breaks ties.
    """
    if latest_only:
        tiebreakers = (
            desc(name)
            for name in (*ARRIVAL_ORDER, *DATE_PARTITION_COLUMNS, *UPDATED_METRICS)
            if name in updates.columns
        )
        updates = dedup_by_key(
            updates, ["id"], [parse_iso("updated_at").desc_nulls_last(), *tiebreakers]
        )
    return _left_join_by_id(
        posts, "id", updates, [col(name) for name in UPDATED_METRICS]
    )


def comments_with_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Enrich each comment with its post's id, title, score, community and media, or nulls if no post matches."""
    return _left_join_by_id(
        comments,
        "post_id",
        posts,
        [col(name).alias(alias) for name, alias in POST_CONTEXT.items()],
    )


def join_comments_and_posts(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner join comments and posts, keeping all columns and suffixing shared names with ``_comment`` and ``_post``."""
    comments, posts = (
        df.select("*", _copy_no(df)) for df in (comments, posts.filter(col("id") != ""))
    )
    return join_with_suffixes(
        comments, posts, "post_id", "id", ("_comment", "_post"), "_copy_no"
    )
