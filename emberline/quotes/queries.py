"""Quote queries over the ``quote_pages`` and ``broker_messages`` tables of a data directory.

Progress is checkpointed in ``output``, so rerunning with the same directory reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple

from emberline.plans.lineage import new_scratch_path
from emberline.quotes import jobs, stages
from emberline.quotes.extraction import TOPIC
from emberline.quotes.insights import enrich_quotes
from emberline.sources.tables import SCHEMAS, table_path
from emberline.streaming.brokers import FolderBroker, get_archived_broker
from emberline.streaming.running import await_all, drain_to_parquet, stream_parquet

WATCHED_KEYWORDS = ("", "life", "fear")
# Five records per file suits a low-volume live stream, but would split a full log into millions of small files.
BULK_RECORDS_PER_FILE = 500_000


def extract_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract and publish quotes from the crawled pages, then read back the published messages."""
    output = output or new_scratch_path(spark, "quotes")
    broker = FolderBroker(f"{output}/messages")
    pages = stream_parquet(
        spark, table_path(data_dir, "quote_pages"), SCHEMAS["quote_pages"]
    )
    await_all(
        [stages.start_publisher(pages, broker, f"{output}/checkpoint", interval=None)]
    )
    return broker.replay(spark, [TOPIC]).select(
        col("headers")["page_id"].cast("bigint").alias("page_id"),
        col("headers")["block_no"].cast("int").alias("block_no"),
        json_tuple(col("payload").cast("string"), "title", "summary", "url").alias(
            "title", "summary", "url"
        ),
    )


def stream_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the quotes stream as JSON Lines and return the archived records."""
    output = output or new_scratch_path(spark, "quote-archive")
    return jobs.archive_feed(
        spark,
        get_archived_broker(data_dir).path,
        output,
        records_per_file=BULK_RECORDS_PER_FILE,
    )


def stream_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the author and lexicon-based sentiment of each streamed quote."""
    return drain_to_parquet(
        enrich_quotes(get_archived_broker(data_dir).subscribe(spark, [TOPIC])), output
    )


def recent_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest 200 quotes."""
    recent_quotes = stages.RecentQuotes(
        spark, output or new_scratch_path(spark, "recent-quotes")
    )
    await_all([recent_quotes.start(get_archived_broker(data_dir), interval=None)])
    return recent_quotes.window().drop("quote_text")


def recent_insights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarise the latest 200 quotes per watched keyword: sentiment distribution, top authors and latest messages."""
    output = output or new_scratch_path(spark, "recent-quotes")
    return jobs.watch_feed(
        spark, get_archived_broker(data_dir).path, output, keywords=WATCHED_KEYWORDS
    )
