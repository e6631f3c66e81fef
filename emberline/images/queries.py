"""Image queries over the ``image_responses`` and ``broker_messages`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from emberline.functions.columns import or_default
from emberline.images import jobs, labelling
from emberline.ml.classification import MAX_CLASSES
from emberline.plans.layout import spread
from emberline.plans.lineage import new_scratch_path
from emberline.sources.tables import read_table, table_path
from emberline.streaming.brokers import MESSAGE_ID


def store(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Store images and return their paths per post. Rerunning with the same ``output`` processes only new posts."""
    messages, downloads = (
        table_path(data_dir, name) for name in ("broker_messages", "image_responses")
    )
    posts = jobs.ingest_with_images(
        spark, messages, downloads, output or new_scratch_path(spark, "image-store")
    )
    paths = array_join("image_paths", " ").alias("image_paths")
    return posts.select(
        *MESSAGE_ID,
        or_default("id", "unknown").alias("post_id"),
        paths,
        "stored_count",
        "stored_bytes"
    )


def categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broad category of every labelled image."""
    labelled = read_table(spark, data_dir, "image_responses").filter(
        col("label").isNotNull()
    )
    return labelled.select(
        "response_id", labelling.broad_category("label").alias("category")
    )
