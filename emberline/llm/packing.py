"""Pack documents densely into training sequences, splitting only documents that exceed the sequence length.

Packing is global across the corpus: Spark counts chunks by length, a compact plan groups the lengths into sequences,
and each chunk is assigned a slot in the plan by its rank.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from emberline.llm.blocks import (
    sizes_to_offsets,
    from_bytes,
    segment_ids,
    concat_ranges,
    sanitize_text,
)
from emberline.llm.packing_plan import PackingPattern, plan_sequences
from emberline.llm.tokenizing import TokenizerFile, encode_documents
from emberline.operators.ranking import with_row_index
from emberline.plans.layout import spread
from emberline.plans.lineage import materialise_as_parquet
from emberline.sources.constants import create_dataframe


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split into chunks of ``capacity`` tokens (the first may be shorter).

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian 32-bit). Null or empty text produces one chunk containing only ``end_id``. Duplicate rows and rows
    with null ids are tokenized as usual, other columns are ignored, and empty input returns no rows.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, token_counts in encode_documents(
            batches, tokenizer.load(), end_id
        ):
            num_chunks = -(-token_counts // capacity)
            doc_idx = segment_ids(num_chunks)
            chunk_idx = concat_ranges(0, num_chunks)
            stop = (
                token_counts[doc_idx] - (num_chunks[doc_idx] - 1 - chunk_idx) * capacity
            )
            length = np.minimum(stop, capacity)
            columns = {
                "id": doc_ids.take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": stop - length,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "length": length,
                    "ids": from_bytes(token_ids, sizes_to_offsets(length), pa.binary()),
                }
            )

    texts = spread(
        docs.select(
            col(id_column).cast("long").alias("id"),
            sanitize_text(text_column).alias("text"),
        )
    )
    chunks = texts.mapInArrow(
        chunk_batches, "id long, piece int, start long, length long, ids binary"
    )
    return chunks.withColumnRenamed("id", id_column)


def _build_slots(patterns: list[PackingPattern]) -> DataFrame:
    """Build one row per pattern and length, covering chunk ranks ``first`` to ``last`` at ``copies`` per sequence."""
    slots, sequence_id = [], 0
    for chunk_counts, num_sequences in patterns:
        offset = 0
        for length, copies in sorted(chunk_counts.items(), reverse=True):
            slots.append((length, sequence_id, offset, copies, copies * num_sequences))
            offset += length * copies
        sequence_id += num_sequences
    slots.sort()
    ranks = sizes_to_offsets([slot[-1] for slot in slots]).tolist()
    rows = [
        (*slot[:-1], first, stop - 1)
        for slot, first, stop in zip(slots, ranks, ranks[1:])
    ]
    return create_dataframe(
        rows,
        "length long, sequence long, offset long, copies long, first long, last long",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, order_by: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, both contiguous from 0.

    Chunks of equal ``length`` are assigned in ``order_by`` order; ties get distinct slots in arbitrary order. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Raises ``ValueError`` if any
    length is null or outside the range 1 to ``capacity``.
    """
    chunks = materialise_as_parquet(chunks.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    chunk_counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in chunk_counts:
        raise ValueError(
            f"{chunk_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slots = broadcast(_build_slots(plan_sequences(chunk_counts, capacity)))

    keyed = chunks.select(
        "length", struct(*order_by).alias("turn"), struct("*").alias("row")
    )
    ranked = with_row_index(keyed, ["length", "turn"], "rank")
    assigned = ranked.join(slots, "length").filter(
        col("rank").between(col("first"), col("last"))
    )
    return assigned.select(
        "row.*",
        expr("sequence + (rank - first) div copies").alias("sequence_id"),
        expr("offset + (rank - first) % copies * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", col(id_column).alias("id"), "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("parts.id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
