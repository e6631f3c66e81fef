"""Incremental backfill job that publishes comments for unprocessed posts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat,
    count,
    from_json,
    lit,
    max_by,
    posexplode,
)

from emberline.forum.publishing import (
    author_or_deleted,
    to_raw_messages,
    filter_successful_fetches,
)
from emberline.forum.records import COMMENT, UPDATE, build_clean_schema
from emberline.forum.replay import attach_posts, deduplicate_posts
from emberline.functions.columns import or_default
from emberline.functions.times import from_epoch_seconds, format_iso, time_literal
from emberline.operators.rows import dedup_by_key
from emberline.plans.lineage import checkpoint
from emberline.streaming.brokers import FolderBroker
from emberline.streaming.ledger import ProcessedKeyStore


def flatten_comments(threads: DataFrame, now: Column) -> DataFrame:
    """Explode threads into one raw record per comment, including the post's id, title and community."""
    exploded = threads.select(
        "post_id",
        or_default("title", "").alias("post_title"),
        or_default("community", "").alias("community"),
        "community_id",
        "permalink",
        posexplode("comments").alias("comment_no", "entry"),
    )
    link_id = concat(lit("t3_"), "post_id")
    return (
        exploded.filter(col("entry").isNotNull())
        .select("*", "entry.*")
        .drop("entry")
        .withColumns(
            {
                "body": or_default("body", ""),
                "author": author_or_deleted("author"),
                "link_id": link_id,
                "is_top_level": col("parent_id").eqNullSafe(link_id),
                "created_utc": format_iso(from_epoch_seconds("created_utc")),
                "permalink": concat("permalink", "id", lit("/")),
                "ingested_at": format_iso(now),
                "arrived_at": now,
            }
        )
    )


class CommentBackfill:
    """Backfill job with state in ``root``. Messages and processed keys are committed together to prevent resends."""

    def __init__(self, spark: SparkSession, root: str):
        self._ledger = ProcessedKeyStore(spark, root, "post_id")

    def run(self, post_messages: DataFrame, fetches: DataFrame, now: datetime) -> int:
        """Process each pending post using its earliest successful thread fetch, and return the run number.

        Each post produces one metric update and one message per comment. Posts with no successful fetch stay pending.
        ``now`` is the UTC timestamp recorded for the run.
        """
        run_ts = time_literal(now)
        earliest_fetches = dedup_by_key(
            filter_successful_fetches(fetches, "thread"),
            ["post_id"],
            ["fetched_at", "fetch_id"],
        )
        threads = checkpoint(
            attach_posts(
                self._ledger.pending(earliest_fetches), deduplicate_posts(post_messages)
            )
        )
        comments = to_raw_messages(
            flatten_comments(threads, run_ts), COMMENT, ["comment_no"]
        )
        updates = to_raw_messages(
            threads.withColumns(
                {"updated_at": format_iso("fetched_at"), "arrived_at": run_ts}
            ),
            UPDATE,
        )

        comment_count = or_default(F.sum(array_size(array_compact("comments"))), 0)
        summary = threads.agg(
            count("*").alias("posts"), comment_count.alias("comments")
        ).withColumn("ran_at", run_ts)
        return self._ledger.commit(
            threads.select("post_id"),
            {"messages": comments.union(updates), "summary": summary},
        )

    def outbox(self) -> FolderBroker:
        """Return a broker with the messages of all committed runs, for a processor to subscribe to."""
        return FolderBroker(self._ledger.output_path("messages"))

    def status(self) -> DataFrame:
        """Return one row with the total ``runs``, ``posts`` and ``comments`` so far, and ``last_run_at``."""
        return self._ledger.output("summary").agg(
            count("*").alias("runs"),
            F.sum("posts").alias("posts"),
            F.sum("comments").alias("comments"),
            max_by("ran_at", "run_no").alias("last_run_at"),
        )

    def published_comments(self) -> DataFrame:
        """Return the published comment records with their ``run_no`` and ``comment_no`` (position in the thread)."""
        messages = self._ledger.output("messages").filter(
            col("topic") == COMMENT.raw_topic
        )
        records = messages.withColumn(
            "record",
            from_json(
                col("payload").cast("string"), build_clean_schema(COMMENT.fields)
            ),
        )
        return records.select(
            "run_no",
            col("headers")["comment_no"].cast("int").alias("comment_no"),
            "record.*",
        )
