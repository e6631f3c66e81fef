"""Text queries over the review, tweet, document and forum tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.forum.archive import read_archived_records
from emberline.forum.records import POST
from emberline.plans.concurrency import run_concurrently
from emberline.plans.layout import spread
from emberline.plans.lineage import checkpoint
from emberline.sources.tables import read_table
from emberline.streaming.brokers import MESSAGE_ID


def _read_post_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archived_records(spark, data_dir, POST, ["title"]).drop("arrived_at")
