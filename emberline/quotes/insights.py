"""Sentiment analysis and summary metrics for quote messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    flatten,
    lit,
    lower,
    replace,
    sort_array,
    translate,
)

from emberline.functions.columns import explode_structs, first_match, record
from emberline.functions.numbers import percent
from emberline.functions.payloads import (
    json_decode,
    decode_utf8_lossy,
    text_with_default,
)
from emberline.functions.text import count_contained, matches_keyword
from emberline.operators.ranking import top_k
from emberline.plans.layout import evaluate_once
from emberline.sources.constants import create_dataframe

# Sentiment lexicons, and the prefixes that precede the author's name in titles.
POSITIVE_WORDS = (
    "love",
    "good",
    "great",
    "happy",
    "life",
    "best",
    "hope",
    "wisdom",
    "truth",
    "beautiful",
    "success",
)
NEGATIVE_WORDS = (
    "hate",
    "bad",
    "death",
    "fail",
    "wrong",
    "lies",
    "stupid",
    "pain",
    "fear",
    "worst",
    "sorrow",
)
TITLE_PREFIXES = ("Citation de ", "Quote by ")

ENRICHED_SCHEMA = (
    "partition_no bigint, offset_no bigint, arrived_at timestamp_ntz, "
    "author string, quote_text string, sentiment string"
)
_SENTIMENTS = ("positive", "negative", "neutral")


def with_lexicon_sentiment(
    df: DataFrame,
    text_col: str,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> DataFrame:
    """Add ``sentiment`` based on which lexicon has more matches. Words match as substrings and count once each."""
    score = count_contained("_lowered", positive) - count_contained(
        "_lowered", negative
    )
    scored = df.withColumn("_lowered", lower(text_col)).withColumn("_balance", score)
    sentiment = first_match(
        {"Positive": col("_balance") > 0, "Negative": col("_balance") < 0}, "Neutral"
    )
    return scored.select(*df.columns, sentiment.alias("sentiment"))


def enrich_quotes(messages: DataFrame) -> DataFrame:
    """Derive the author, text and sentiment of each message whose title and summary are strings or missing.

    Invalid UTF-8 bytes are dropped.
    """
    fields = {"title": text_with_default("Unknown"), "summary": text_with_default("")}
    decoded = evaluate_once(
        messages, quote=json_decode(decode_utf8_lossy("payload"), fields)
    )
    author = col("quote.title")
    text = col("quote.summary")
    valid_df = decoded.filter(author.isNotNull() & text.isNotNull())
    for prefix in TITLE_PREFIXES:
        author = replace(author, lit(prefix), lit(""))
    quotes = valid_df.select(
        "partition_no",
        "offset_no",
        "arrived_at",
        author.alias("author"),
        text.alias("quote_text"),
    )
    return with_lexicon_sentiment(quotes, "quote_text")


def newest_first() -> list[Column]:
    return [desc(name) for name in ("arrived_at", "partition_no", "offset_no")]


def get_latest_quotes(quotes: DataFrame, size: int, feed_size: int = 50) -> DataFrame:
    """Return the latest ``size`` quotes with ``recency_rank``, ``export_text`` and an ``in_feed`` flag.

    ``export_text`` replaces double quotes with single quotes and commas with semicolons.
    """
    return top_k(quotes, newest_first(), size, "recency_rank").withColumns(
        {
            "export_text": translate("quote_text", '",', "';"),
            "in_feed": col("recency_rank") <= feed_size,
        }
    )


def keyword_insights(
    latest_quotes: DataFrame,
    keywords: Sequence[str],
    max_authors: int = 5,
    max_ranks: int = 15,
) -> DataFrame:
    """Compute the sentiment distribution, top authors and latest recency ranks for each keyword.

    Keywords are matched against the text and author in the output of :func:`get_latest_quotes`, so no group is
    larger than that window.
    """
    match_structs = [
        record(keyword=lit(word), hit=matches_keyword(["quote_text", "author"], word))
        for word in keywords
    ]
    matches = latest_quotes.select(
        "author", "sentiment", "recency_rank", explode_structs(match_structs)
    ).filter("hit")
    per_author = matches.groupBy("keyword", "author").agg(
        count("*").alias("total"),
        *(
            count_if(col("sentiment") == sentiment.title()).alias(sentiment)
            for sentiment in _SENTIMENTS
        ),
        collect_list("recency_rank").alias("ranks"),
    )
    author_entry = record(
        order=-col("total"), author="author", text=concat_ws("=", "author", "total")
    )
    per_keyword = per_author.groupBy("keyword").agg(
        *(F.sum(name).alias(name) for name in ("total", *_SENTIMENTS)),
        F.slice(sort_array(collect_list(author_entry))["text"], 1, max_authors).alias(
            "authors"
        ),
        F.slice(sort_array(flatten(collect_list("ranks"))), 1, max_ranks)
        .cast("array<string>")
        .alias("ranks"),
    )
    positive_pct, negative_pct = (
        F.round(percent(sentiment, "total")).cast("int")
        for sentiment in ("positive", "negative")
    )
    keywords_df = create_dataframe([(word,) for word in keywords], "keyword string")
    return (
        keywords_df.join(per_keyword, "keyword", "left")
        .fillna(0)
        .select(
            "keyword",
            "total",
            *_SENTIMENTS,
            positive_pct.alias("positive_pct"),
            negative_pct.alias("negative_pct"),
            (100 - positive_pct - negative_pct).alias("neutral_pct"),
            concat_ws("|", "authors").alias("top_authors"),
            concat_ws(",", "ranks").alias("newest_ranks"),
        )
    )
