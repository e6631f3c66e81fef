"""File-based jobs for tweet data."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberline.operators.ranking import with_row_index
from emberline.plans.layout import spread
from emberline.sources.exports import scan_parquet_or_csv
from emberline.sources.sinks import write_parquet
from emberline.streaming.brokers import create_broker
from emberline.streaming.running import run_streams
from emberline.tweets.cleaning import FULL_STOP_WORDS, CleaningRules, preprocess_tweets
from emberline.tweets.serving import SCORED_SCHEMA, start_scoring
from emberline.tweets.training import SentimentModel, train_hashed_classifiers

logger = logging.getLogger(__name__)


def preprocess_export(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    stop_words: Sequence[str] = tuple(FULL_STOP_WORDS),
) -> DataFrame:
    """Clean tweets from CSV or Parquet and write the input columns plus ``text_clean`` to Parquet."""
    cleaned = preprocess_tweets(
        spread(scan_parquet_or_csv(spark, source)), CleaningRules(tuple(stop_words))
    )
    output_df = write_parquet(cleaned, output, overwrite)
    logger.info("Wrote %d tweets to %s", output_df.count(), output)
    return output_df


def _scan_labelled_text(spark: SparkSession, path: str) -> DataFrame:
    tweets = scan_parquet_or_csv(spark, path)
    text_col = "text_clean" if "text_clean" in tweets.columns else "text"
    tweets = tweets.withColumn("text_clean", col(text_col).cast("string")).filter(
        col("text_clean").isNotNull()
    )
    return (
        tweets
        if "tweet_id" in tweets.columns
        else with_row_index(tweets, tweets.columns, "tweet_id")
    )


def train_from_export(
    spark: SparkSession,
    source: str,
    output: str,
    overwrite: bool = False,
    stop_words: Sequence[str] = tuple(FULL_STOP_WORDS),
) -> DataFrame:
    """Train, compare and save the two hashed TF-IDF classifiers, and return their predictions.

    The source is the ``.parquet`` output of :func:`preprocess_export` with the same ``stop_words``, or a CSV whose
    ``text`` is assumed to be clean. Rows with null text are dropped, and a missing ``tweet_id`` column is generated.
    """
    tweets = _scan_labelled_text(spark, source)
    return train_hashed_classifiers(tweets, CleaningRules(tuple(stop_words))).deliver(
        output, overwrite
    )


def score_table(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    overwrite: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score the ``text`` column of a CSV or Parquet table with a saved model and write the result to Parquet.

    Runs inference only, so no labels are required. ``keep`` lists the input columns to pass through (default: all).
    """
    sentiment_model = SentimentModel.load(spark, model)
    input_df = scan_parquet_or_csv(spark, source)
    passthrough_cols = keep or input_df.columns
    scored = sentiment_model.score(
        spread(input_df.select(*dict.fromkeys([*passthrough_cols, "text"])))
    )
    return write_parquet(
        scored if "text" in passthrough_cols else scored.drop("text"), output, overwrite
    )


def score_feed(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> DataFrame:
    """Score tweet messages from a Parquet table or ``kafka://HOST:PORT`` with a saved model.

    Writes to ``output/scored``. With a trigger ``interval`` such as ``"10 seconds"``, the job runs until stopped.
    """
    scored_dir = f"{output}/scored"
    checkpoint_dir = f"{output}/checkpoint"
    run_streams(
        lambda trigger: [
            start_scoring(
                spark, create_broker(source), model, scored_dir, checkpoint_dir, trigger
            )
        ],
        interval,
    )
    return spark.read.schema(SCORED_SCHEMA).parquet(scored_dir)
