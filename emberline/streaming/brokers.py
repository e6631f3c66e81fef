"""Message brokers backed by Kafka or a Parquet directory. Both expose the same schema to jobs.

Incoming messages have ``topic``, ``partition_no``, ``offset_no``, ``arrived_at``, ``msg_key``, ``payload`` and
``headers``. Build outgoing messages with :func:`to_outgoing_messages`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    create_map,
    lit,
    map_entries,
    map_from_entries,
    transform,
)
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.columns import ColumnOrName, as_column, record
from emberline.functions.times import utc_wall_clock
from emberline.sources.tables import SCHEMAS, table_path
from emberline.streaming.running import stream_parquet
from emberline.streaming.versions import VersionedFolder

MESSAGE_ID = ("topic", "partition_no", "offset_no")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID)
MESSAGE_SCHEMA = f"{SCHEMAS['broker_messages']}, headers map<string,string>"

StartingOffsets = Literal["earliest", "latest"]


class Broker(Protocol):
    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        """Stream the topics. ``state_dir`` is a per-subscriber directory for persisting the starting position."""

    def replay(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Batch-read every partition of the topics from the earliest to the latest offset."""

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes outgoing messages."""


def to_outgoing_messages(
    df: DataFrame,
    topic: Column,
    key: ColumnOrName,
    payload: ColumnOrName,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Convert rows to outgoing messages. The columns named in ``headers`` become string message headers.

    Kafka assigns offsets and timestamps itself. The Parquet broker cannot, so its messages inherit the partition,
    offset and timestamp of the source row.
    """
    inherited = {
        "partition_no": "bigint",
        "offset_no": "bigint",
        "arrived_at": "timestamp_ntz",
    }
    header_parts = (
        part for name in headers for part in (lit(name), col(name).cast("string"))
    )
    return df.select(
        topic.alias("topic"),
        *(
            (col(name) if name in df.columns else lit(None)).cast(dtype).alias(name)
            for name, dtype in inherited.items()
        ),
        as_column(key).cast("string").alias("msg_key"),
        as_column(payload).alias("payload"),
        create_map(*header_parts).cast("map<string,string>").alias("headers"),
    )


@dataclass(frozen=True)
class FolderBroker:
    """A broker backed by a Parquet directory with a single publisher. Provides exactly-once delivery."""

    path: str
    files_per_batch: int = 256

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.files_per_batch
        )
        if start == "latest":
            initial_files = self._files_at_first_start(spark, state_dir)
            messages = messages.select("*", "_metadata.file_path").join(
                initial_files, "file_path", "left_anti"
            )
        return messages.drop("file_path").filter(col("topic").isin(*topics))

    def replay(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .filter(col("topic").isin(*topics))
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return messages.writeStream.format("parquet").option("path", self.path)

    def _files_at_first_start(
        self, spark: SparkSession, state_dir: str | None
    ) -> DataFrame:
        if state_dir is None:
            raise ValueError(
                "Starting from the latest message needs a state folder to remember where that was"
            )
        manifest = VersionedFolder(spark, f"{state_dir}/files_at_start")
        if manifest.latest() is None:
            files = (
                spark.read.schema(MESSAGE_SCHEMA)
                .parquet(self.path)
                .select("_metadata.file_path")
                .distinct()
            )
            with manifest.commit(0) as path:
                files.write.parquet(path)
        return spark.read.parquet(manifest.path(0))


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Kafka, with at-least-once publishing. Requires the ``spark-sql-kafka`` package."""

    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    messages_per_batch: int = 10_000_000

    def subscribe(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        start: StartingOffsets = "earliest",
        state_dir: str | None = None,
    ) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self._reading(topics, start),
        }
        return from_kafka_rows(
            spark.readStream.format("kafka").options(**options).load()
        )

    def replay(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka")
            .options(**self._reading(topics, "earliest"))
            .load()
        )

    def publisher(self, messages: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_rows(messages)
            .writeStream.format("kafka")
            .options(**self._connection())
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _reading(self, topics: Sequence[str], start: StartingOffsets) -> dict[str, str]:
        return {
            "subscribe": ",".join(topics),
            "startingOffsets": start,
            "includeHeaders": "true",
            **self._connection(),
        }


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema, keeping the first value of any duplicate header key."""
    keys = col("headers.key")
    unique_headers = F.filter(
        "headers",
        lambda header, index: array_position(keys, header["key"]) == index + 1,
    )
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        utc_wall_clock("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
        map_from_entries(unique_headers).cast("map<string,string>").alias("headers"),
    )


def to_kafka_rows(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = transform(
        map_entries("headers"),
        lambda header: record(key=header["key"], value=header["value"].cast("binary")),
    )
    return messages.select(
        "topic",
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        headers.alias("headers"),
    )


def create_broker(address: str, batch_size: int = 0) -> Broker:
    """Create a Kafka broker for ``kafka://HOST:PORT``, or a Parquet broker for any other path.

    A backlog is processed in bounded micro-batches that commit individually. ``batch_size`` overrides the default
    limit, measured in messages for Kafka and in files for Parquet.
    """
    servers = address.removeprefix("kafka://")
    if servers == address:
        return FolderBroker(address, batch_size or FolderBroker.files_per_batch)
    return KafkaBroker(
        servers, messages_per_batch=batch_size or KafkaBroker.messages_per_batch
    )


def get_archived_broker(data_dir: str) -> FolderBroker:
    """Return a broker backed by the ``broker_messages`` table in ``data_dir``."""
    return FolderBroker(table_path(data_dir, "broker_messages"))
