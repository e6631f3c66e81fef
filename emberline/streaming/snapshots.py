"""Small snapshot tables for dashboards, refreshed after every micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from emberline.functions.columns import ColumnOrName
from emberline.sources.constants import create_dataframe
from emberline.sources.sinks import write_parquet
from emberline.streaming.versions import VersionedFolder

# Retain old versions for a few batches so that files are not deleted while a reader is scanning them.
_RETAINED_VERSIONS = 5

Exporter = Callable[[DataFrame, str], None]


class SnapshotStore:
    """A table versioned by batch ID. Writes are idempotent: a committed batch replayed after a restart is skipped."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark = spark
        self._schema = schema
        self._versions = VersionedFolder(spark, root)

    def folder(self) -> str | None:
        """Return the latest version's directory, which contains ``rows`` and any exports."""
        latest = self._versions.latest()
        return None if latest is None else self._versions.path(latest)

    def read(self) -> DataFrame:
        snapshot_dir = self.folder()
        if snapshot_dir is None:
            return create_dataframe([], self._schema)
        return self._spark.read.schema(self._schema).parquet(f"{snapshot_dir}/rows")

    def of_totals(self, totals: DataFrame) -> DataStreamWriter:
        """Return a stream writer that stores the complete result of a streaming aggregation."""
        return totals.writeStream.outputMode("complete").foreachBatch(self._store)

    def of_first_rows(
        self,
        stream: DataFrame,
        order_by: Sequence[ColumnOrName],
        limit: int,
        exporter: Exporter | None = None,
    ) -> DataStreamWriter:
        """Return a stream writer that keeps the top ``limit`` rows across batches; sort descending for the latest.

        Each task in a batch emits at most ``limit`` rows. ``exporter`` may write additional outputs from the new
        snapshot to the version's directory; they are committed atomically with it.
        """

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store(
                batch_df.unionByName(self.read()).orderBy(*order_by).limit(limit),
                batch_id,
                exporter,
            )

        return stream.writeStream.foreachBatch(merge_batch)

    def _store(
        self, df: DataFrame, batch_id: int, exporter: Exporter | None = None
    ) -> None:
        latest = self._versions.latest()
        if latest is not None and latest > batch_id:
            raise ValueError(
                f"The snapshot is at batch {latest} but the stream's checkpoint at {batch_id}"
            )
        if latest == batch_id:
            # Force evaluation: an aggregation only commits its state when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        with self._versions.commit(batch_id) as staging_dir:
            snapshot = write_parquet(df, f"{staging_dir}/rows")
            if exporter:
                exporter(snapshot, staging_dir)
        self._versions.prune(_RETAINED_VERSIONS)
