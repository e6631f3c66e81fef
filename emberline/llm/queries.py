"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from emberline.llm.decontamination import find_contamination
from emberline.llm.embedding_dedup import group_similar_embeddings
from emberline.llm.language import fit_languages
from emberline.llm.packing import tokenize_and_chunk, pack_chunks
from emberline.llm.quality import MIN_SCORE, QualityModel, fit_quality
from emberline.llm.simhash import group_by_simhash
from emberline.llm.token_counts import count_tokens
from emberline.llm.token_files import read_token_files, write_token_files
from emberline.llm.tokenizing import TokenizerFile
from emberline.llm.toxicity import MAX_PROBABILITY, ToxicityModel, fit_toxicity
from emberline.llm.training import is_held_out
from emberline.plans.layout import spread
from emberline.plans.lineage import new_scratch_path
from emberline.sources.tables import read_table, table_path

ID_TOKENIZER = "byte_bpe_50k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
SEQUENCE_LENGTH = 1024
PACKED_END_ID = 2
STORED_END_ID = 0
# The toxicity labels are binary. Positive labels are refined into three grades: mild, strong and severe.
TOXIC_GRADES = 3


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from the training data."""
    return spark.read.schema("item_id bigint, text string").parquet(
        table_path(data_dir, "benchmark")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier, excluding held-out documents."""
    return fit_quality(
        read_table(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity severity model, excluding held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    return fit_toxicity(
        docs, _read_training_labels(spark, data_dir), flag_grades=TOXIC_GRADES
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token ids."""
    chunks = tokenize_and_chunk(
        docs,
        TokenizerFile.read(ID_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        PACKED_END_ID,
    )
    chunk_checksums = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_chunks(
        chunk_checksums, SEQUENCE_LENGTH, ["doc_id", "piece", "ids_crc32"]
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, using a model fitted without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.filter(~is_held_out()))
    predictions = spread(docs.select("doc_id", "text")).select(
        "doc_id", model.identify("text").alias("found")
    )
    language = col("found.language").alias("lang_pred")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), language, "found.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = group_by_simhash(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document chunk in packed training sequences of 1,024 tokens."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    score = quality_model(spark, data_dir).assess("text")["score"].alias("score")
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        TokenizerFile.read(COUNT_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to Arrow files, then read back one row per document with a checksum of its ids."""
    folder = output or new_scratch_path(spark, "tokens")
    tokenizer = TokenizerFile.read(ID_TOKENIZER, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, folder, STORED_END_ID
    )
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and grade, and whether it is flagged as toxic."""
    prediction = toxicity_model(spark, data_dir).assess("text").alias("found")
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    graded = docs.select("doc_id", prediction).select("doc_id", "found.*")
    return graded.withColumn("toxic", col("probability") >= MAX_PROBABILITY)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label and flag the one to keep in each group."""
    groups = group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    return find_contamination(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )
