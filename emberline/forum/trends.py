"""Daily mention counts and trends for keywords and communities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    inline,
    lag,
    lit,
    lower,
    transform,
    when,
)

from emberline.forum.copies import arrival_date, first_copies
from emberline.functions.columns import record
from emberline.functions.text import DELETION_MARKERS, ascii_words
from emberline.functions.times import parse_iso
from emberline.operators.joins import join_lookup
from emberline.plans.lineage import checkpoint

POST_TEXTS = ("title", "selftext")
COMMENT_TEXTS = ("body",)
SHARED_FIELDS = ("id", "created_utc", "community_normalized")


def _extract_mentions(
    records: DataFrame, text_columns: Sequence[str], is_post: bool
) -> DataFrame:
    """Return one row per deduplicated record and distinct term, with ``kind`` set to community or keyword."""
    combined_text = concat_ws(
        " ",
        *(when(~col(name).isin(*DELETION_MARKERS), col(name)) for name in text_columns)
    )
    words = array_distinct(transform(ascii_words(combined_text, min_length=2), lower))
    keywords = transform(words, lambda word: record(kind=lit("keyword"), term=word))
    terms = array_append(
        keywords, record(kind=lit("community"), term="community_normalized")
    )
    day = coalesce(parse_iso("created_utc").cast("date"), arrival_date(records))
    return first_copies(records).select(
        inline(terms), day.alias("day"), lit(is_post).alias("is_post")
    )


def keyword_trends(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Count cleaned ``posts`` and ``comments`` per term and day, and compute their ``share`` of that day's records.

    A keyword is a case-insensitive sequence of two or more ASCII letters. Records are grouped by creation date, falling
    back to arrival date. ``share_change`` is the day-over-day change, or null if the previous day has no records.
    """
    mentions = _extract_mentions(posts, POST_TEXTS, True).union(
        _extract_mentions(comments, COMMENT_TEXTS, False)
    )
    counts = mentions.groupBy("kind", "term", "day").agg(
        count_if("is_post").alias("posts"), count_if(~col("is_post")).alias("comments")
    )
    counts = checkpoint(counts)
    record_count = col("posts") + col("comments")
    # Every record has exactly one community, so the community rows sum to the daily totals.
    daily_totals = (
        counts.filter(col("kind") == "community")
        .groupBy("day")
        .agg(F.sum(record_count).alias("records"))
    )
    next_days = daily_totals.select(
        date_add("day", 1).alias("day"), lit(True).alias("has_eve")
    )
    with_totals = join_lookup(
        counts, checkpoint(daily_totals.join(next_days, "day", "left")), "day"
    )

    share = record_count / col("records")
    term_window = Window.partitionBy("kind", "term").orderBy("day")
    previous_share = when(
        lag("day").over(term_window) == date_sub("day", 1), lag(share).over(term_window)
    ).otherwise(0.0)
    share_change = when(col("has_eve"), share - previous_share)
    return with_totals.select(
        *counts.columns, share.alias("share"), share_change.alias("share_change")
    )
