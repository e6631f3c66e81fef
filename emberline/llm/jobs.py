"""Corpus processing jobs that read from an arbitrary Parquet path."""

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.licences import scan_licences
from emberline.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from emberline.llm.queries import ID_TOKENIZER, PACKED_END_ID, SEQUENCE_LENGTH
from emberline.llm.tokenizing import TokenizerFile


def licences(spark: SparkSession, source: str) -> DataFrame:
    """Detect the declared or inherited licence of each file in a table of ``doc_id``, ``path`` and ``text``."""
    return scan_licences(spark.read.parquet(source))


def training_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str = ID_TOKENIZER,
    tokenizer_dir: str | None = None,
    length: int = SEQUENCE_LENGTH,
    end_id: int = PACKED_END_ID,
) -> DataFrame:
    """Tokenize a table of ``doc_id`` and ``text`` into packed sequences of token ids with document boundaries."""
    chunks = tokenize_and_chunk(
        spark.read.parquet(source),
        TokenizerFile.read(tokenizer, tokenizer_dir),
        length,
        end_id,
    )
    return assemble_sequences(pack_chunks(chunks, length))
