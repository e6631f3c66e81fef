"""Checkpoints and scratch paths on shared storage, so that intermediate data survives executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster must name one, since a temporary
    folder would be visible to one machine only.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if root and not (
            current_dir and current_dir.startswith(Folder(spark, root).path)
        ):
            sc.setCheckpointDir(root)
        elif not root and not current_dir:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow table to shared storage, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str = "table") -> DataFrame:
    """Materialise a wide table as Parquet so that downstream reads benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
