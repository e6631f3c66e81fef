"""Detection of benchmark contamination in training documents using size-partitioned MinHash containment search.

MinHash estimates Jaccard similarity, which is near zero between a short item and a long document that contains
it. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each partition gets its own
number of hashes. Documents are sketched per window, with windows as large as the partition's largest item.

If a document contains a fraction t of an item's s shingles, the item's minimum-hash shingle is in the document with
probability t, and is then also the minimum of its window of w shingles with probability at least s / (s + w). This
holds regardless of document length or shingle position. Every candidate is verified against the full document.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, octet_length, xxhash64
from pyspark.sql.types import StructType

from emberline.llm.blocks import (
    sizes_to_offsets,
    lookup_indices,
    segment_ids,
    concat_ranges,
    slices,
    iter_text_blocks,
    sanitize_text,
)
from emberline.llm.rows import drop_rows_by_key, row_key
from emberline.llm.words import (
    GOLDEN_RATIO_64,
    hash_strings,
    hash_windows,
    tokenize_words,
)
from emberline.operators.ranking import with_exclusive_running_total
from emberline.plans.layout import spread
from emberline.plans.lineage import materialise_as_parquet

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
_SIGNATURE_BYTES = 512
_LOOKUP_BATCH_SIZE = 1 << 20
_SEED = 42


@dataclass(frozen=True)
class ContainmentSearch:
    """Search settings. An item matches a document containing at least ``min_containment`` of its distinct shingles.

    ``miss_probability`` bounds the false negative rate for pairs exactly at that threshold. Items are indexed in
    batches of ``batch_bytes``, including texts and signatures, and the corpus is scanned once per batch.
    """

    shingle_words: int = SHINGLE_WORDS
    min_containment: float = MIN_CONTAINMENT
    miss_probability: float = 1e-6
    batch_bytes: int = 32 << 20


def _min_hashes(
    shingles: np.ndarray, starts: np.ndarray, num_hashes: int
) -> Iterator[np.ndarray]:
    """Yield the MinHash value of each shingle segment, as one array per hash function."""
    shingles_u32 = shingles.astype(np.uint32)
    for multiplier in (
        np.random.default_rng(_SEED).integers(1 << 32, size=num_hashes, dtype=np.uint32)
        | 1
    ):
        yield np.minimum.reduceat(shingles_u32 * multiplier, starts)


def _document_shingle_keys(doc_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Return a 64-bit key for each (document, shingle) pair."""
    return shingles ^ (doc_indices.astype(np.uint64) * GOLDEN_RATIO_64).view(np.int64)


class _MinHashPartition:
    """MinHash index of items with the same shingle ``width`` and sizes within a factor of two."""

    def __init__(
        self,
        item_ids: pa.Array,
        shingle_sets: list[np.ndarray],
        width: int,
        search: ContainmentSearch,
    ):
        self.width = width
        self._item_ids = item_ids
        self._min_containment = search.min_containment
        self._shingles = np.concatenate(shingle_sets)
        self._sizes = np.array(list(map(len, shingle_sets)))
        self._starts, self._window = (
            sizes_to_offsets(self._sizes)[:-1],
            self._sizes.max(),
        )
        collision_probability = (
            search.min_containment
            * self._sizes.min()
            / (self._sizes.min() + self._window)
        )
        num_hashes = math.ceil(
            math.log(search.miss_probability) / math.log1p(-collision_probability)
        )
        signatures = np.stack(
            list(_min_hashes(self._shingles, self._starts, num_hashes))
        )
        self._minima = np.sort(signatures)
        self._postings = np.argsort(signatures).astype(np.int32).ravel()

    def _candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of distinct (document, item) pairs where a window shares a MinHash with the item."""
        window_counts = -(-counts // self._window)
        window_to_doc = segment_ids(window_counts)
        starts = (
            sizes_to_offsets(counts)[window_to_doc]
            + concat_ranges(0, window_counts) * self._window
        )
        hits = []
        for hash_idx, sketch in enumerate(
            _min_hashes(shingles, starts, len(self._minima))
        ):
            minima = self._minima[hash_idx]
            offsets = lookup_indices(minima, sketch)
            hit_idx = np.flatnonzero(offsets >= 0)
            sizes = np.searchsorted(minima, sketch[hit_idx], "right") - offsets[hit_idx]
            hits.append(
                np.column_stack(
                    [
                        window_to_doc[hit_idx],
                        hash_idx * len(minima) + offsets[hit_idx],
                        sizes,
                    ]
                )
            )
        doc_idx, offsets, sizes = np.unique(np.concatenate(hits), axis=0).T
        for doc_range in slices(
            np.bincount(doc_idx, sizes).astype(np.int64), _LOOKUP_BATCH_SIZE
        ):
            chunk = slice(*np.searchsorted(doc_idx, [doc_range.start, doc_range.stop]))
            item_idx = self._postings[concat_ranges(offsets[chunk], sizes[chunk])]
            pairs = np.unique(np.repeat(doc_idx[chunk], sizes[chunk]) << 32 | item_idx)
            yield pairs >> 32, pairs & 0xFFFFFFFF

    def matches(
        self, keys: pa.Array, shingles: np.ndarray, counts: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate (document, item) pairs whose exact containment meets the threshold."""
        for documents, items in self._candidates(shingles, counts):
            unique_docs = np.unique(documents)
            doc_shingles = shingles[
                concat_ranges(
                    sizes_to_offsets(counts)[unique_docs], counts[unique_docs]
                )
            ]
            sorted_keys = np.sort(
                _document_shingle_keys(
                    np.repeat(unique_docs, counts[unique_docs]), doc_shingles
                )
            )
            for chunk in slices(self._sizes[items], _LOOKUP_BATCH_SIZE):
                doc_idx = documents[chunk]
                item_idx = items[chunk]
                sizes = self._sizes[items[chunk]]
                query_keys = _document_shingle_keys(
                    np.repeat(doc_idx, sizes),
                    self._shingles[concat_ranges(self._starts[item_idx], sizes)],
                )
                overlap = np.add.reduceat(
                    lookup_indices(sorted_keys, query_keys) >= 0,
                    sizes_to_offsets(sizes)[:-1],
                    dtype=np.int64,
                )
                columns = {
                    "row_key": keys.take(doc_idx),
                    "item_id": self._item_ids.take(item_idx),
                }
                verified = pa.record_batch(
                    {**columns, "shared_shingles": overlap, "item_shingles": sizes}
                )
                yield verified.filter(overlap / sizes >= self._min_containment)


def _partition_items(
    items: pa.Table, search: ContainmentSearch
) -> list[_MinHashPartition]:
    words = tokenize_words(items["text"].combine_chunks())
    word_hashes = hash_strings(words.distinct)[words.codes]
    widths = np.minimum(words.counts, search.shingle_words)
    items_by_partition: dict[tuple[int, int], dict[int, np.ndarray]] = {}
    for width in np.unique(widths[widths > 0]).tolist():
        shingles, counts = hash_windows(word_hashes, words.counts, width)
        offsets = sizes_to_offsets(counts)
        for item_idx in np.flatnonzero(widths == width).tolist():
            shingle_set = np.unique(shingles[offsets[item_idx] : offsets[item_idx + 1]])
            items_by_partition.setdefault(
                (width, (len(shingle_set) - 1).bit_length()), {}
            )[item_idx] = shingle_set
    item_ids = items["item_id"].combine_chunks()
    return [
        _MinHashPartition(
            item_ids.take(list(shingle_sets)),
            list(shingle_sets.values()),
            width,
            search,
        )
        for (width, _), shingle_sets in items_by_partition.items()
    ]


def _search_batches(
    partitions: list[_MinHashPartition], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = tokenize_words(block["text"])
        word_hashes = hash_strings(words.distinct)[words.codes]
        for width in sorted({partition.width for partition in partitions}):
            shingles, counts = hash_windows(word_hashes, words.counts, width)
            for partition in partitions:
                if partition.width == width:
                    yield from partition.matches(block["row_key"], shingles, counts)


def _find_matches(
    docs: DataFrame,
    items: DataFrame,
    search: ContainmentSearch,
    id_column: str,
    text_column: str,
) -> DataFrame:
    if not 0 < search.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = items.select("item_id", sanitize_text("text").alias("text")).distinct()
    items = items.withColumn("size", octet_length("text") + lit(_SIGNATURE_BYTES))
    items = with_exclusive_running_total(
        items, [xxhash64("item_id", "text")], "size", "before"
    )
    items = items.withColumn("batch", floor(col("before") / search.batch_bytes))

    texts = spread(
        docs.select(
            row_key(id_column, text_column).alias("row_key"),
            sanitize_text(text_column).alias("text"),
        )
    )
    schema = StructType([texts.schema["row_key"], items.schema["item_id"]]).toNullable()
    schema = schema.add("shared_shingles", "long").add("item_shingles", "long")
    matches = []
    for batch_id in range((items.agg(F.max("batch")).first()[0] or 0) + 1):
        partitions = _partition_items(
            items.filter(col("batch") == batch_id).toArrow(), search
        )
        matches.append(
            materialise_as_parquet(
                texts.mapInArrow(partial(_search_batches, partitions), schema),
                "contamination",
            )
        )
    return reduce(DataFrame.union, matches)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that the document contains.

    Output columns are ``id_column``, ``item_id``, ``shared_shingles``, ``item_shingles`` and their ratio,
    ``containment``. Words are case-insensitive sequences of letters and digits. An item shorter than a shingle must
    match as a whole phrase, so exclude items too short to indicate contamination. Null texts and texts without words
    never match. Duplicate document rows are each reported, duplicate item rows are deduplicated, and null IDs are
    preserved. Other columns are ignored. The result is empty if either input is empty.
    """
    matches = _find_matches(docs, items, search, id_column, text_column)
    containment = (col("shared_shingles") / col("item_shingles")).alias("containment")
    doc_id = col("row_key.id").alias(id_column)
    return matches.select(
        doc_id, "item_id", "shared_shingles", "item_shingles", containment
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    search: ContainmentSearch = ContainmentSearch(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows flagged by ``find_contamination``, preserving all columns. IDs do not affect which rows are dropped."""
    return drop_rows_by_key(
        docs,
        _find_matches(docs, items, search, id_column, text_column),
        id_column,
        text_column,
    )
