"""Quote jobs that read from a broker: a Parquet directory of messages, or ``kafka://HOST:PORT``.

Each job processes the available data and exits. With a trigger ``interval`` such as ``"5 seconds"``, it runs until
stopped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.quotes import stages
from emberline.streaming.brokers import create_broker
from emberline.streaming.running import run_streams


def archive_feed(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    records_per_file: int = 5,
) -> DataFrame:
    """Archive the quotes topic as JSON Lines and return the archived records."""
    run_streams(
        lambda trigger_interval: [
            stages.start_archive(
                spark, create_broker(source), output, trigger_interval, records_per_file
            )
        ],
        interval,
    )
    return stages.read_archive(spark, output)


def watch_feed(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    size: int = 200,
    keywords: Sequence[str] = ("",),
) -> DataFrame:
    """Maintain a snapshot of the latest quotes, with a CSV export and per-keyword metrics, and return the metrics."""
    recent_quotes = stages.RecentQuotes(spark, output, size, keywords)
    run_streams(
        lambda trigger_interval: [
            recent_quotes.start(create_broker(source), trigger_interval)
        ],
        interval,
    )
    return recent_quotes.figures()
