"""Count tokens per document without storing token ids.

Subword pieces are counted once per distinct pre-token in the corpus and joined to each document's pre-token
frequencies. The join is split by frequency to avoid skew: the most common pre-tokens, which would be hot keys, are
joined map-side, and only the long tail is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from emberline.llm.blocks import (
    sizes_to_offsets,
    byte_lengths,
    lookup_indices,
    iter_text_blocks,
    sanitize_text,
)
from emberline.llm.tokenizing import ID_TYPE, TokenizerFile
from emberline.llm.words import hash_strings
from emberline.plans.layout import spread
from emberline.plans.lineage import materialise_as_parquet

_FREQUENCY_SCHEMA = "id long, n_bytes long, common_tokens long, rare array<struct<pre_token: string, frequency: long>>"


def _piece_count(pre_token_column: str, source: TokenizerFile) -> Column:
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = source.load()
        for pre_tokens in batches:
            yield pa.array(
                byte_lengths(tokenizer.encode(pre_tokens)) // ID_TYPE.itemsize
            )

    return arrow_udf(count_pieces, "long")(pre_token_column).alias("pieces")


def _count_recurring_pre_tokens(
    source: TokenizerFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = source.load()
    for block in iter_text_blocks(batches):
        pre_tokens = tokenizer.pre_tokens(block["text"])
        counts = np.bincount(pre_tokens.codes)
        yield pa.record_batch(
            {"pre_token": pre_tokens.distinct, "count": counts}
        ).filter(counts > 1)


def _build_piece_count_lookup(
    texts: DataFrame, source: TokenizerFile, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and piece counts for up to ``limit`` of the pre-tokens that recur most within blocks."""
    recurring = texts.select("text").mapInArrow(
        partial(_count_recurring_pre_tokens, source), "pre_token string, count long"
    )
    recurring = materialise_as_parquet(
        recurring.groupBy("pre_token").agg(F.sum("count").alias("count")), "recurring"
    )
    # Bin ln(count) in steps of 0.1, so the histogram has at most a few hundred bins regardless of the counts.
    frequency_bin = floor(10 * log("count"))
    histogram = sorted(recurring.groupBy(frequency_bin).count().collect(), reverse=True)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total <= limit
    ]
    common = recurring.filter(frequency_bin.isin(top_bins))
    lookup = common.select(
        xxhash64("pre_token").alias("key"), _piece_count("pre_token", source)
    ).toArrow()
    lookup = lookup.sort_by("key")
    return lookup["key"].to_numpy(), lookup["pieces"].to_numpy()


def _count_document_frequencies(
    source: TokenizerFile,
    common_keys: np.ndarray,
    common_pieces: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens and the frequencies of its rare pre-tokens."""
    tokenizer = source.load()
    for block in iter_text_blocks(batches):
        pre_tokens = tokenizer.pre_tokens(block["text"])
        doc_idx, codes, frequencies = pre_tokens.frequencies()
        lookup_idx = lookup_indices(common_keys, hash_strings(pre_tokens.distinct))[
            codes
        ]
        is_rare = lookup_idx < 0
        common_tokens = np.bincount(
            doc_idx[~is_rare],
            frequencies[~is_rare] * common_pieces[lookup_idx[~is_rare]],
            len(block),
        )
        rare_batch = pa.record_batch(
            {
                "pre_token": pre_tokens.distinct.take(codes[is_rare]),
                "frequency": frequencies[is_rare],
            }
        )
        offsets = sizes_to_offsets(np.bincount(doc_idx[is_rare], minlength=len(block)))
        rare_per_doc = pa.ListArray.from_arrays(offsets, rare_batch.to_struct_array())
        yield pa.record_batch(
            {
                "id": block["id"],
                "n_bytes": block["n_bytes"],
                "common_tokens": common_tokens.astype(np.int64),
                "rare": rare_per_doc,
            }
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    common_pre_tokens: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes`` and ``n_tokens``, the token count of the full text without added special ids.

    ``common_pre_tokens`` caps the size of the lookup table sent to every task and does not affect the result. Null and
    empty texts count as 0. Duplicate rows and rows with null ids are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    n_bytes = coalesce(octet_length(text_column), lit(0)).cast("long").alias("n_bytes")
    doc_id = col(id_column).cast("long").alias("id")
    texts = spread(
        docs.select(doc_id, n_bytes, sanitize_text(text_column).alias("text"))
    )
    count_frequencies = partial(
        _count_document_frequencies,
        tokenizer,
        *_build_piece_count_lookup(texts, tokenizer, common_pre_tokens),
    )
    # Materialise the generated row ids with the rows, so a task retry cannot change them afterwards.
    doc_counts = materialise_as_parquet(
        texts.mapInArrow(count_frequencies, _FREQUENCY_SCHEMA).withColumn(
            "row", monotonically_increasing_id()
        ),
        "rare",
    )

    rare = doc_counts.select("row", inline("rare"))
    piece_counts = materialise_as_parquet(
        rare.select("pre_token")
        .distinct()
        .select("*", _piece_count("pre_token", tokenizer)),
        "pieces",
    )
    rare_totals = (
        rare.join(piece_counts, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("tail"))
    )
    n_tokens = col("common_tokens") + coalesce("tail", lit(0))
    return doc_counts.join(rare_totals, "row", "left").select(
        col("id").alias(id_column), "n_bytes", n_tokens.alias("n_tokens")
    )
