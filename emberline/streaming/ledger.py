"""Processed-key tracking for incremental batch jobs."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from emberline.plans.concurrency import run_concurrently
from emberline.streaming.versions import VersionedFolder

_PROCESSED_KEYS = "handled"


class ProcessedKeyStore:
    """Stores the keys processed by previous runs, along with each run's outputs.

    A run's keys and outputs are committed atomically. A failed run leaves no visible output, and its keys
    remain pending.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self._spark = spark
        self._key = key
        self._runs = VersionedFolder(spark, root)

    def last_run(self) -> int:
        """Return the last committed run number, or 0 if there is none."""
        return self._runs.latest() or 0

    def pending(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key has not been processed yet."""
        return (
            df.join(self.handled(), self._key, "left_anti") if self.last_run() else df
        )

    def commit(
        self, processed_keys: DataFrame, outputs: Mapping[str, DataFrame]
    ) -> int:
        """Commit a run and return its number. ``processed_keys`` may include metadata columns besides the key."""
        run_no = self.last_run() + 1
        with self._runs.commit(run_no) as path:
            tables = {_PROCESSED_KEYS: processed_keys, **outputs}
            writers = {
                name: df.withColumn("run_no", lit(run_no)).write
                for name, df in tables.items()
            }
            run_concurrently(
                self._spark,
                [
                    partial(writer.parquet, f"{path}/{name}")
                    for name, writer in writers.items()
                ],
            )
        return run_no

    def handled(self) -> DataFrame:
        return self.output(_PROCESSED_KEYS)

    def output(self, name: str) -> DataFrame:
        """Read the named output across all committed runs, including ``run_no``."""
        return self._spark.read.parquet(self.output_path(name))

    def output_path(self, name: str) -> str:
        """Return a glob matching the named output of all committed runs, usable as a streaming source."""
        return f"{self._runs.path('*')}/{name}"
