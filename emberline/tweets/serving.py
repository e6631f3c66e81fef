"""Streaming sentiment inference for tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.payloads import STRICT_INTEGER, TEXT, json_decode, decode_utf8
from emberline.plans.layout import evaluate_once
from emberline.streaming.brokers import Broker, StartingOffsets
from emberline.streaming.running import start
from emberline.tweets.training import SentimentModel

TOPIC = "tweets"
SCORED_SCHEMA = (
    "partition_no bigint, offset_no bigint, tweet_id bigint, sentiment_label string, text_clean string, "
    "p_positive double, p_negative double, p_neutral double, predicted_sentiment string"
)


def decode_tweets(messages: DataFrame) -> DataFrame:
    """Decode one row per message. Missing or mistyped fields, and all fields of a malformed payload, are null."""
    tweet = json_decode(
        decode_utf8("payload"),
        {"id": STRICT_INTEGER, "sentiment_label": TEXT, "text": TEXT},
    )
    decoded_df = evaluate_once(messages, tweet=tweet).select(
        "partition_no", "offset_no", "tweet.*"
    )
    return decoded_df.withColumnRenamed("id", "tweet_id")


def start_scoring(
    spark: SparkSession,
    broker: Broker,
    model_path: str,
    output: str,
    checkpoint: str,
    interval: str | None = "10 seconds",
    starting_offsets: StartingOffsets = "earliest",
) -> StreamingQuery:
    """Score tweets with a saved :class:`SentimentModel` and append them exactly once to ``output`` as Parquet."""
    tweets = decode_tweets(
        broker.subscribe(spark, [TOPIC], starting_offsets, checkpoint)
    )
    scored_df = SentimentModel.load(spark, model_path).score(tweets).drop("text")
    return start(
        scored_df.writeStream.format("parquet").option("path", output),
        checkpoint,
        interval,
    )
