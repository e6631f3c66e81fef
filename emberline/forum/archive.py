"""Read cleaned forum records directly from a data directory's broker log, for analyses that do not need the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberline.forum.records import RAW_TOPICS, RecordKind, clean_records
from emberline.streaming.brokers import get_archived_broker


def read_archived_records(
    spark: SparkSession,
    data_dir: str,
    kind: RecordKind,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return all cleaned records of the given kind as a batch DataFrame."""
    return clean_records(
        get_archived_broker(data_dir).replay(spark, RAW_TOPICS), kind, fields
    )
