"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from emberline.plans.lineage import new_scratch_path
from emberline.sources.folders import Folder


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so wrap the file name in a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint_dir``.

    With a trigger ``interval`` it runs until stopped. Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def run_streams(
    start_streams: Callable[[str | None], Iterable[StreamingQuery]],
    interval: str | None,
) -> None:
    """Run streams until stopped if a trigger ``interval`` is given, then process all remaining data.

    ``start_streams`` takes a trigger interval and starts the queries. If it yields them lazily, each finishes its
    backlog before the next starts, as dependent stages require.
    """
    if interval:
        await_all(start_streams(interval))
    for query in start_streams(None):
        query.awaitTermination()


def drain_to_parquet(stream: DataFrame, output: str | None = None) -> DataFrame:
    """Append a stream's unprocessed rows to the Parquet table ``output/rows`` and return that table."""
    spark = stream.sparkSession
    output = output or new_scratch_path(spark, "stream")
    writer = stream.writeStream.format("parquet").option("path", f"{output}/rows")
    await_all([start(writer, f"{output}/checkpoint", None)])
    return spark.read.schema(stream.schema).parquet(f"{output}/rows")
