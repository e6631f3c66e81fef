"""Forum queries over the ``broker_messages`` and ``post_fetches`` tables in a data directory.

Streaming queries checkpoint to ``output``, so rerunning with the same directory processes only new files.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.forum import joins, replay, replies, trends
from emberline.forum.archive import read_archived_records
from emberline.forum.records import (
    COMMENT,
    RECORD_KINDS,
    POST,
    RAW_TOPICS,
    UPDATE,
    RecordKind,
    clean_records,
)
from emberline.forum.routing import REJECTED_TOPIC, parse_typed_records
from emberline.plans.concurrency import run_concurrently
from emberline.plans.lineage import checkpoint, new_scratch_path
from emberline.sources.lake import get_partition_folder
from emberline.sources.tables import SCHEMAS, read_table, table_path
from emberline.streaming.brokers import ARRIVAL_ORDER, FolderBroker, get_archived_broker
from emberline.streaming.running import await_all, drain_to_parquet, stream_parquet


def _stream_clean_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: RecordKind,
    fields: str,
) -> DataFrame:
    records = clean_records(
        get_archived_broker(data_dir).subscribe(spark, RAW_TOPICS), kind, fields.split()
    )
    return drain_to_parquet(records.drop("arrived_at"), output)


def posts_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return streamed posts with markup stripped and fields cast to their types."""
    fields = """id title selftext author community_normalized score num_comments image_count upvote_ratio is_self
        over_18 has_media media_type"""
    return _stream_clean_records(spark, data_dir, output, POST, fields)


def comments_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return streamed comments with markup stripped, fields cast to their types and deletions flagged."""
    fields = "id post_id body post_title author community_normalized score depth is_top_level is_deleted"
    return _stream_clean_records(spark, data_dir, output, COMMENT, fields)


def updates_clean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return streamed post updates with metrics cast to numeric types."""
    fields = """id original_score updated_score score_growth original_num_comments updated_num_comments
        original_upvote_ratio updated_upvote_ratio"""
    return _stream_clean_records(spark, data_dir, output, UPDATE, fields)


def _read_deduplicated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay.deduplicate_posts(
        get_archived_broker(data_dir).replay(spark, [POST.raw_topic])
    )


def replay_unique_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record and the message count for each post on the posts topic."""
    output_columns = (
        "id",
        "partition_no",
        "offset_no",
        "arrived_at",
        "title",
        "community",
        "score",
        "copies",
    )
    return _read_deduplicated_posts(spark, data_dir).select(*output_columns)


def metric_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each post's first published metrics with those of every later fetch."""
    return replay.metric_updates(
        _read_deduplicated_posts(spark, data_dir),
        read_table(spark, data_dir, "post_fetches"),
    )


def _read_checkpointed_records(
    spark: SparkSession,
    data_dir: str,
    fields_by_kind: Mapping[RecordKind, Sequence[str]],
) -> list[DataFrame]:
    """Read the join inputs, checkpointing them because a salted join also scans each one to detect hot keys."""
    join_inputs = (
        read_archived_records(spark, data_dir, kind, fields)
        for kind, fields in fields_by_kind.items()
    )
    return run_concurrently(spark, [partial(checkpoint, df) for df in join_inputs])


def _read_posts_and_updates(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    fields_by_kind = {
        POST: ["id", "score", "num_comments"],
        UPDATE: ["id", "updated_at", *joins.UPDATED_METRICS],
    }
    return _read_checkpointed_records(spark, data_dir, fields_by_kind)


def posts_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to all of its metric updates."""
    return joins.posts_with_updates(*_read_posts_and_updates(spark, data_dir)).drop(
        *ARRIVAL_ORDER
    )


def posts_with_latest_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each post to its latest metric update."""
    return joins.posts_with_updates(
        *_read_posts_and_updates(spark, data_dir), latest_only=True
    ).drop(*ARRIVAL_ORDER)


def comments_with_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich comments with their post's title, score, community and media type."""
    join_inputs = _read_checkpointed_records(
        spark,
        data_dir,
        {COMMENT: ["id", "post_id", "score"], POST: list(joins.POST_CONTEXT)},
    )
    joined = joins.comments_with_posts(*join_inputs)
    return joined.drop(*ARRIVAL_ORDER).withColumnsRenamed(
        {"id": "comment_id", "score": "comment_score"}
    )


def reply_chains(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Return each comment's position in its reply chain."""
    return replies.reply_chains(
        read_archived_records(spark, data_dir, COMMENT, replies.FIELDS)
    ).deliver(output, overwrite)


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's and community's daily share of records, with its day-over-day change."""
    posts = read_archived_records(
        spark, data_dir, POST, trends.SHARED_FIELDS + trends.POST_TEXTS
    )
    comments = read_archived_records(
        spark, data_dir, COMMENT, trends.SHARED_FIELDS + trends.COMMENT_TEXTS
    )
    return trends.keyword_trends(posts, comments)
