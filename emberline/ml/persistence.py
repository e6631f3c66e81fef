"""Save and load fitted stages in MLlib's native format, which any Spark application can read."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import SparkSession


def save_stages(
    stages: Sequence[Transformer], path: str, overwrite: bool = False
) -> None:
    writer = PipelineModel(list(stages)).write()
    (writer.overwrite() if overwrite else writer).save(path)


def load_stages(spark: SparkSession, path: str) -> tuple[Transformer, ...]:
    return tuple(PipelineModel.read().session(spark).load(path).stages)
