"""Tweet queries over the ``tweets`` and ``broker_messages`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from emberline.plans.lineage import checkpoint, new_scratch_path
from emberline.sources.tables import read_table, table_path
from emberline.streaming.versions import VersionedFolder
from emberline.tweets import dashboard, jobs, training
from emberline.tweets.cleaning import preprocess_tweets

WATCHED_KEYWORDS = ("", "price", "good|bad")


def _load_preprocessed_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return preprocess_tweets(read_table(spark, data_dir, "tweets"))


def preprocess(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Clean the tweet text, write it to Parquet for training and return the written rows."""
    output = output or new_scratch_path(spark, "tweets")
    preprocessed_df = jobs.preprocess_export(
        spark,
        table_path(data_dir, "tweets"),
        table_path(output, "preprocessed"),
        overwrite,
    )
    return preprocessed_df.select("tweet_id", "text_clean", "sentiment")


def train_classifiers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Train two hashed TF-IDF classifiers and return their sentiment predictions for every labelled tweet."""
    output = output or new_scratch_path(spark, "tweets")
    preprocess(spark, data_dir, output, overwrite)
    return jobs.train_from_export(
        spark, table_path(output, "preprocessed"), output, overwrite
    )


def model_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return the confusion matrices and per-class metrics of two n-gram classifiers."""
    return training.compare_ngram_classifiers(
        _load_preprocessed_tweets(spark, data_dir)
    ).deliver(output, overwrite)


def _get_or_train_serving_model(spark: SparkSession, data_dir: str, output: str) -> str:
    """Return the model path under ``output``, first training on the labelled tweets if no saved model exists."""
    model_path = f"{output}/model"
    if not training.SentimentModel.is_saved(spark, model_path):
        with VersionedFolder(spark, output).staged("model") as staging_path:
            training.train_serving_model(
                _load_preprocessed_tweets(spark, data_dir)
            ).save(staging_path)
    return model_path


def stream_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the tweet stream with a saved model. Reruns with the same ``output`` score only new messages."""
    output = output or new_scratch_path(spark, "tweet-scoring")
    model_path = _get_or_train_serving_model(spark, data_dir, output)
    return jobs.score_feed(
        spark, table_path(data_dir, "broker_messages"), model_path, output
    )


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
    model: str | None = None,
) -> DataFrame:
    """Score every tweet from its text alone, using the saved ``model`` or, by default, the streaming job's model."""
    output = output or new_scratch_path(spark, "tweet-scoring")
    model = model or _get_or_train_serving_model(spark, data_dir, output)
    return jobs.score_table(
        spark,
        table_path(data_dir, "tweets"),
        model,
        f"{output}/batch",
        overwrite,
        ["tweet_id"],
    )


def keyword_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment distribution for all tweets and for those matching each watched keyword."""
    return dashboard.keyword_kpis(
        read_table(spark, data_dir, "tweets"), WATCHED_KEYWORDS
    )


def hourly_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive, negative and neutral tweets per hour."""
    hourly_df = dashboard.sentiment_timeline(read_table(spark, data_dir, "tweets"))
    return hourly_df.withColumnRenamed("period_start", "hour_start")


def length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of tweet lengths per sentiment."""
    return dashboard.length_histogram(read_table(spark, data_dir, "tweets"))
