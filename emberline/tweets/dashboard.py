"""Dashboard metrics over raw, labelled tweets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, length, lit, window

from emberline.functions.columns import explode_structs, record, map_values
from emberline.functions.numbers import percent
from emberline.functions.text import matches_keyword, word_count
from emberline.operators.aggregates import histogram, pivot_counts
from emberline.tweets.cleaning import SENTIMENTS, filter_labelled

LENGTH_BINS = {"characters": 20, "words": 15}


def keyword_kpis(
    tweets: DataFrame, keywords: Sequence[str], sentiments: Sequence[str] = SENTIMENTS
) -> DataFrame:
    """Compute the sentiment distribution for each keyword regex in a single pass, including zero counts."""
    matches = [
        matches_keyword(["text"], keyword, regex=True).alias(f"_{index}")
        for index, keyword in enumerate(keywords)
    ]
    match_flags = tweets.filter(col("sentiment").isin(*sentiments)).select(
        "sentiment", *matches
    )

    def build_kpi(index: int, sentiment: str) -> Column:
        return record(
            keyword=lit(keywords[index]),
            sentiment=lit(sentiment),
            tweet_count=count_if(col(f"_{index}") & (col("sentiment") == sentiment)),
            total=count_if(f"_{index}"),
        )

    kpis = array(
        *(
            build_kpi(index, sentiment)
            for index in range(len(keywords))
            for sentiment in sentiments
        )
    )
    counts = match_flags.agg(kpis.alias("cells")).select(inline("cells"))
    return counts.withColumn("pct", percent("tweet_count", "total"))


def sentiment_timeline(tweets: DataFrame, window_duration: str = "1 hour") -> DataFrame:
    """Count tweets per sentiment in tumbling windows over ``posted_at``. Empty windows are omitted."""
    windowed = filter_labelled(tweets).groupBy(
        window("posted_at", window_duration).alias("period")
    )
    counts = windowed.agg(
        *pivot_counts("sentiment", {label: label for label in SENTIMENTS})
    )
    return counts.select(col("period.start").alias("period_start"), *SENTIMENTS)


def length_histogram(tweets: DataFrame) -> DataFrame:
    """Compute histograms of raw text length, in characters and in words, per sentiment."""
    measures = {"characters": length("text"), "words": word_count("text")}
    lengths = filter_labelled(tweets).select(
        "sentiment",
        explode_structs(
            [
                record(measure=lit(name), length=value)
                for name, value in measures.items()
            ]
        ),
    )
    binned = histogram(
        lengths, "length", map_values("measure", LENGTH_BINS), ["measure", "sentiment"]
    )
    return binned.withColumnRenamed("row_count", "tweet_count")
