from datetime import UTC
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, raise_error

from emberline.streaming.brokers import (
    FolderBroker,
    KafkaBroker,
    create_broker,
    from_kafka_rows,
    to_outgoing_messages,
    to_kafka_rows,
)
from emberline.streaming.ledger import ProcessedKeyStore
from emberline.streaming.running import await_all, drain_to_parquet, run_streams, start
from emberline.streaming.versions import VersionedFolder
from tests.odd_rows import DST_GAP_TIMESTAMP, make_message
from tests.support import assert_rows, write_table


def test_latest_offset_skips_existing_messages_only_on_first_start(spark, tmp_path):
    broker = FolderBroker(str(tmp_path / "in"))
    for offset in range(3):
        write_table(
            tmp_path / "in" / f"{offset}.parquet",
            "broker_messages",
            [make_message(topic, offset, {}) for topic in "abc"],
        )
        received_df = drain_to_parquet(
            broker.subscribe(spark, ["a", "b"], "latest", str(tmp_path / "state")),
            str(tmp_path / "out"),
        )
    assert_rows(
        received_df.select("topic", "offset_no"),
        [("a", 1), ("a", 2), ("b", 1), ("b", 2)],
    )


def test_messages_round_trip_through_kafka_schema(spark):
    input_df = spark.createDataFrame(
        [("k", b"{}", 7, None)], "id string, body binary, fetch_id int, reason string"
    )
    produced_df = to_kafka_rows(
        to_outgoing_messages(
            input_df, lit("posts"), "id", "body", ["fetch_id", "reason"]
        )
    )
    consumed_df = produced_df.withColumns(
        {
            "key": col("key").cast("binary"),
            "partition": lit(2),
            "offset": lit(5),
            "timestamp": lit(DST_GAP_TIMESTAMP.replace(tzinfo=UTC)),
            "headers": concat("headers", "headers"),
        }
    )
    assert_rows(
        from_kafka_rows(consumed_df),
        [
            (
                "posts",
                2,
                5,
                DST_GAP_TIMESTAMP,
                "k",
                b"{}",
                {"fetch_id": "7", "reason": None},
            )
        ],
    )


def test_kafka_subscription_options(monkeypatch):
    mock_spark = Mock()
    monkeypatch.setattr("emberline.streaming.brokers.from_kafka_rows", Mock())
    KafkaBroker("broker.example:9092", {"maxOffsetsPerTrigger": "500"}).subscribe(
        mock_spark, ["a", "b"], "latest"
    )
    mock_spark.readStream.format("kafka").options.assert_called_once_with(
        **{"kafka.bootstrap.servers": "broker.example:9092"},
        subscribe="a,b",
        startingOffsets="latest",
        includeHeaders="true",
        maxOffsetsPerTrigger="500",
    )


def test_uri_scheme_determines_broker_type():
    assert create_broker("kafka://a.example:1,b.example:2") == KafkaBroker(
        "a.example:1,b.example:2"
    )
    assert create_broker("hdfs:///messages") == FolderBroker("hdfs:///messages")


def test_await_all_stops_other_queries_on_failure(spark, odd_dir, tmp_path):
    messages_df = FolderBroker(f"{odd_dir}/broker_messages.parquet").subscribe(
        spark, ["posts"]
    )
    healthy_query = start(
        messages_df.writeStream.format("noop"), str(tmp_path / "healthy"), "1 second"
    )
    failing_query = start(
        messages_df.select(raise_error("made to fail")).writeStream.format("noop"),
        str(tmp_path / "failing"),
        None,
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive


def test_run_streams_drains_pending_messages_after_stop(spark, odd_dir, tmp_path):
    broker = FolderBroker(f"{odd_dir}/broker_messages.parquet")

    def start_streams(interval):
        writer = broker.subscribe(spark, ["posts"]).writeStream.option(
            "path", str(tmp_path / "out")
        )
        query = start(writer, str(tmp_path / "checkpoint"), interval)
        if interval:
            query.stop()
        return [query]

    run_streams(start_streams, "1 hour")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        broker.replay(spark, ["posts"]).collect(),
    )


def test_failed_commit_leaves_keys_pending(spark, tmp_path):
    key_store = ProcessedKeyStore(spark, str(tmp_path), "id")
    input_df = spark.range(4)
    key_store.commit(spark.range(2), {"results": spark.range(2)})
    with pytest.raises(Exception, match="made to fail"):
        key_store.commit(
            key_store.pending(input_df),
            {"results": input_df.filter(raise_error("made to fail").cast("boolean"))},
        )
    assert key_store.last_run() == 1
    assert_rows(key_store.pending(input_df), [(2,), (3,)])
    assert_rows(key_store.output("results"), [(0, 1), (1, 1)])


def test_prune_retains_versions_from_previous_runs(spark, tmp_path):
    (tmp_path / "version-0").mkdir()
    versions = VersionedFolder(spark, str(tmp_path))
    for version in (1, 2, 10):
        with versions.commit(version) as path:
            (tmp_path / path).mkdir()
        versions.prune(keep=2)
    assert versions.latest() == 10
    assert {folder.name for folder in tmp_path.iterdir()} == {
        "version-0",
        "version-2",
        "version-10",
    }
