"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). ``docs`` is the previous stage's output, and ``sf_dir`` is the data directory
containing the labelled documents and the benchmark. All stages but the last only filter ``docs``, preserving any extra
columns regardless of name. Texts are evaluated in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from emberline.llm import queries
from emberline.llm.decontamination import drop_contaminated
from emberline.llm.quality import drop_low_quality
from emberline.llm.simhash import drop_near_duplicates
from emberline.llm.toxicity import drop_toxic
from emberline.plans.lineage import materialise_as_parquet
from emberline.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5. Null or empty texts, null ids and duplicates are kept."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5, including null and blank texts. Null ids and duplicates are kept."""
    return drop_low_quality(docs, queries.quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null or empty texts, null ids and duplicates are kept."""
    return drop_contaminated(docs, queries.benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences. A null or empty text yields only the end-of-text token."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
