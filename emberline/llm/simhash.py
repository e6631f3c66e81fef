"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. Fingerprints are indexed by
(position, byte), pairs that share at least 8 - d posting lists become candidates, and their exact distance is verified.

A single global index would have only 2,048 posting lists, each growing with the corpus. It is therefore sharded by a
few bytes that a matching pair is guaranteed to share, and each shard indexes the remaining positions. No match is lost.
"""

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from emberline.functions.columns import ColumnOrName
from emberline.llm.blocks import map_texts, concat_ranges
from emberline.llm.components import LINK_SCHEMA, to_star_links, with_components
from emberline.llm.rows import keep_rows_by_key, row_key
from emberline.llm.tiles import split_into_tiles, map_tiles
from emberline.operators.joins import join_lookup, salted_join
from emberline.plans.layout import spread
from emberline.plans.lineage import materialise_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SLICE_SIZE = 512
_FINGERPRINT_BYTES = 8
_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 of over half of the
    shingles, counting duplicates. A text shorter than a shingle counts as one shingle; null and blank texts hash to 0.
    """

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(value, shingle_words)
            for value in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(fingerprints), np.int64))

    return map_texts(text, fingerprint_block, "long")


def _shard_positions(max_distance: int) -> list[tuple[int, ...]]:
    """Return sets of byte positions such that any pair within ``max_distance`` matches on at least one set.

    By the pigeonhole principle, one half of the fingerprint contains at least half of the matching bytes.
    """
    min_matching_bytes = -(-(_FINGERPRINT_BYTES - max_distance) // 2)
    return [
        *combinations(range(_FINGERPRINT_BYTES // 2), min_matching_bytes),
        *combinations(
            range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES), min_matching_bytes
        ),
    ]


def _shard_key(positions: tuple[int, ...]) -> Column:
    """Build a shard key: a bitmask of ``positions`` in the low byte, then the fingerprint bytes at those positions."""
    key = lit(sum(1 << position for position in positions)).cast("long")
    for key_position, position in enumerate(positions, start=1):
        key += shiftleft(
            shiftrightunsigned("node", 8 * position).bitwiseAND(255), 8 * key_position
        )
    return key


def _link_in_tiles(
    max_distance: int, members: pa.RecordBatch, tile: np.ndarray
) -> pa.RecordBatch:
    fingerprints = members["node"].to_numpy()
    shard_mask = members["bucket"].to_numpy() & 255
    member_idx, position = np.nonzero(
        ~shard_mask[:, None] >> np.arange(_FINGERPRINT_BYTES) & 1
    )
    posting_keys = (
        tile[member_idx] * _FINGERPRINT_BYTES + position
    ) << 8 | fingerprints[member_idx] >> 8 * position & 255
    order = np.argsort(posting_keys, kind="stable")
    member_idx = member_idx[order]
    posting_keys = posting_keys[order]

    next_idx = np.arange(1, len(member_idx) + 1)
    pair_counts = np.searchsorted(posting_keys, posting_keys, "right") - next_idx
    pair_keys = (
        np.repeat(member_idx, pair_counts) * len(fingerprints)
        + member_idx[concat_ranges(next_idx, pair_counts)]
    )
    unique_pairs, matching_bytes = np.unique(pair_keys, return_counts=True)
    left, right = np.divmod(unique_pairs, len(fingerprints))

    is_candidate = (
        matching_bytes + np.bitwise_count(shard_mask[left])
        >= _FINGERPRINT_BYTES - max_distance
    )
    left = fingerprints[left[is_candidate]]
    right = fingerprints[right[is_candidate]]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return to_star_links(left[is_match], right[is_match])


def link_fingerprints(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return (``node``, ``parent``) edges between the distinct fingerprints in ``node``.

    Tasks emit star graphs with the same connected components as the full set of pairs within ``max_distance``.
    A shard with more than ``slice_size`` fingerprints is split across tasks.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")
    members = nodes.select(
        "node",
        explode(array(*map(_shard_key, _shard_positions(max_distance)))).alias(
            "bucket"
        ),
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    oversized_buckets = materialise_as_parquet(
        bucket_sizes.filter(col("bucket_size") > slice_size), "crowded-shards"
    )
    tiles = split_into_tiles(
        join_lookup(members, oversized_buckets, "bucket", {"bucket_size": 1}, ["node"]),
        slice_size,
    )
    return map_tiles(
        tiles.drop("own_slice"),
        partial(_link_in_tiles, max_distance),
        LINK_SCHEMA,
        2 * SLICE_SIZE,
    )


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    fingerprints = spread(docs.select(id_column, text_column)).select(
        row_key(id_column, text_column).alias("row_key"),
        fingerprint(text_column, shingle_words).alias("fingerprint"),
    )
    fingerprints = materialise_as_parquet(fingerprints, "fingerprints")
    nodes = fingerprints.groupBy(col("fingerprint").alias("node")).agg(
        F.min("row_key.id").alias("first_id")
    )
    nodes = materialise_as_parquet(nodes, "distinct-fingerprints")
    components = with_components(nodes, link_fingerprints(nodes, max_distance))
    return salted_join(
        fingerprints, components, "fingerprint", "node", spread_by=["row_key"]
    )


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts have fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a
    null id are matched too, and a group with only null ids has a null ``component_id``. Other columns are ignored, and
    empty input returns no rows.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return grouped.select(
        col("row_key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` group, preserving all columns regardless of their names.

    The row with the smallest id is kept, once even if duplicated. A null id is kept only if its group has no other id.
    """
    grouped = _assign_components(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return keep_rows_by_key(
        docs,
        grouped.groupBy("root").agg(F.min("row_key").alias("row_key")),
        id_column,
        text_column,
    )
