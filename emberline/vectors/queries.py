"""Vector queries over the ``embeddings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.tables import read_table
from emberline.vectors.analysis import reduce_vectors

EMBEDDING_DIM = 64


def reduce_embeddings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Project each embedding onto the top 50 principal components."""
    embeddings = read_table(spark, data_dir, "embeddings").drop("label")
    return reduce_vectors(embeddings, "embedding", EMBEDDING_DIM).deliver(
        output, overwrite
    )
