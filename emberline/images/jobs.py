"""File-based image jobs."""

from pyspark.sql import DataFrame, SparkSession

from emberline.forum.jobs import lake_root
from emberline.forum.records import RecordKind
from emberline.forum.stages import start_direct_lake_writer
from emberline.images.features import pixel_stats
from emberline.images.storage import append_with_images, read_posts_with_images
from emberline.sources.blobs import scan_file_catalog
from emberline.sources.tables import SCHEMAS
from emberline.streaming.brokers import create_broker
from emberline.streaming.running import run_streams


def ingest_with_images(
    spark: SparkSession,
    source: str,
    downloads: str,
    output: str,
    interval: str | None = None,
    batch_size: int = 0,
) -> DataFrame:
    """Stream raw forum messages into the lake, writing images before their posts, and return all posts in the lake.

    ``source`` is a Parquet table of messages or ``kafka://HOST:PORT``. ``downloads`` is a Parquet table of image
    responses, reloaded for each micro-batch. Images are written to ``output/images``, and posts store their paths
    relative to ``output``. Rerunning with the same ``output`` processes only new messages.
    """

    def append_batch(records: DataFrame, kind: RecordKind, root: str) -> None:
        responses = records.sparkSession.read.schema(
            SCHEMAS["image_responses"]
        ).parquet(downloads)
        append_with_images(records, kind, root, responses, output)

    lake_path = lake_root(output)
    broker = create_broker(source, batch_size)
    checkpoint_path = f"{output}/checkpoint"
    run_streams(
        lambda trigger: [
            start_direct_lake_writer(
                spark, broker, lake_path, checkpoint_path, trigger, append_batch
            )
        ],
        interval,
    )
    return read_posts_with_images(spark, lake_path)


def list_store(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list the path, name and size of every file under ``source``."""
    return scan_file_catalog(spark, source)


def measure_store(spark: SparkSession, source: str) -> DataFrame:
    """Compute the size, shape, brightness and mean colour of every image file under ``source``, recursively."""
    files = scan_file_catalog(spark, source, with_content=True)
    return pixel_stats(files.withColumnRenamed("content", "body"), "file_path")
