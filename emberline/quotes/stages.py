"""Streaming stages of the quotes feed. With ``interval=None``, a stage processes the available data and stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.payloads import TEXT, json_decode, decode_utf8
from emberline.quotes import insights
from emberline.quotes.extraction import TOPIC, extract_quotes, quote_messages
from emberline.sources.sinks import write_csv, write_parquet
from emberline.streaming.brokers import Broker
from emberline.streaming.running import start
from emberline.streaming.snapshots import SnapshotStore

INTERVAL = "5 seconds"
_ARCHIVE_SCHEMA = (
    "source string, title string, summary string, url string, timestamp string"
)


def start_publisher(
    pages: DataFrame,
    broker: Broker,
    checkpoint_dir: str,
    interval: str | None = INTERVAL,
) -> StreamingQuery:
    """Extract quotes from a stream of crawled pages and publish them to the broker."""
    return start(
        broker.publisher(quote_messages(extract_quotes(pages))),
        checkpoint_dir,
        interval,
    )


def start_archive(
    spark: SparkSession,
    broker: Broker,
    root: str,
    interval: str | None = INTERVAL,
    records_per_file: int = 5,
) -> StreamingQuery:
    """Append the raw payload of every message that is a JSON object to new JSON Lines files in ``root/lines``."""
    text = decode_utf8("payload")
    valid_messages = broker.subscribe(spark, [TOPIC]).filter(
        json_decode(text, {"source": TEXT}).isNotNull()
    )
    # In valid JSON, a raw line break can only be whitespace between tokens, so it is safe to replace.
    writer = valid_messages.select(
        regexp_replace(text, r"[\r\n]", " ").alias("line")
    ).writeStream.format("text")
    return start(
        writer.options(path=f"{root}/lines", maxRecordsPerFile=records_per_file),
        f"{root}/checkpoint",
        interval,
    )


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.schema(_ARCHIVE_SCHEMA)
        .json(f"{root}/lines")
        .withColumnRenamed("timestamp", "sent_at")
    )


class RecentQuotes:
    """A snapshot of the latest ``size`` quotes in ``root``, with a CSV export and metrics refreshed every micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        size: int = 200,
        keywords: Sequence[str] = ("",),
    ):
        self._spark = spark
        self._root = root
        self._size = size
        self._keywords = keywords
        self._snapshot = SnapshotStore(
            spark, f"{root}/snapshots", insights.ENRICHED_SCHEMA
        )

    def start(self, broker: Broker, interval: str | None = INTERVAL) -> StreamingQuery:
        quotes = insights.enrich_quotes(broker.subscribe(self._spark, [TOPIC]))
        writer = self._snapshot.of_first_rows(
            quotes, insights.newest_first(), self._size, self._export
        )
        return start(writer, f"{self._root}/checkpoint", interval)

    def folder(self) -> str | None:
        """Return the directory of the current ``rows``, ``export`` and ``figures``, or None before the first batch."""
        return self._snapshot.folder()

    def window(self) -> DataFrame:
        return insights.get_latest_quotes(self._snapshot.read(), self._size)

    def figures(self) -> DataFrame:
        snapshot_dir = self.folder()
        return (
            self._spark.read.parquet(f"{snapshot_dir}/figures")
            if snapshot_dir
            else insights.keyword_insights(self.window(), self._keywords)
        )

    def _export(self, quotes: DataFrame, snapshot_dir: str) -> None:
        latest_quotes = insights.get_latest_quotes(quotes, self._size)
        write_csv(
            latest_quotes.select("arrived_at", "author", "sentiment", "export_text"),
            f"{snapshot_dir}/export",
        )
        write_parquet(
            insights.keyword_insights(latest_quotes, self._keywords),
            f"{snapshot_dir}/figures",
        )
