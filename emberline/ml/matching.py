"""Exact top-k inner product search between two DataFrames of vectors, without a cross join.

One block of candidates is broadcast to give every query an initial top-k list. The remaining candidates are grouped
into blocks of nearby vectors, and each query is routed only to blocks that could improve its list. Within a block,
:mod:`emberline.ml.boxes` prunes candidates in the same way.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from emberline.functions.numbers import safe_divide
from emberline.functions.vectors import squared_norm
from emberline.ml import boxes
from emberline.ml.matrices import to_lists, to_matrix
from emberline.operators.joins import broadcast_if_small
from emberline.operators.ranking import top_n_per_group, with_row_index
from emberline.operators.rows import deterministic_rand
from emberline.plans.lineage import checkpoint
from emberline.sources.constants import create_dataframe

BLOCK_SIZE = 200_000
_MIN_BLOCK_SIZE = 100
_QUERIES_PER_BATCH = 2_048
_BATCHES_PER_TASK = 10
_MATCH_LISTS_SCHEMA = "id bigint, match_id array<bigint>, score array<double>"


@dataclass(frozen=True)
class _SearchIndex:
    """The first block's principal ``axes``, which give the tightest bounding boxes, and its broadcast box table."""

    axes: np.ndarray
    first_block: Broadcast

    def rotate(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return to_matrix(vectors, len(self.axes)) @ self.axes


def top_matches(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the top ``k`` candidates for each query ``id`` as ``place``, ``match_id`` and ``score``.

    Both inputs have ``id bigint`` and ``vector array<float>``. No task holds more than ``block_size`` candidates.
    """
    block_size = max(block_size, _MIN_BLOCK_SIZE)
    count, total_squared_norm = candidates.agg(
        F.count("*"), F.sum(squared_norm("vector"))
    ).first()
    if count == 0:
        return create_dataframe(
            [], "id bigint, place int, match_id bigint, score double"
        )
    if count <= block_size:
        match_lists = _search_first_block(queries, _build_search_index(candidates), k)
        matches = match_lists.select("id", posexplode(arrays_zip("match_id", "score")))
        return matches.select(
            "id", (col("pos") + 1).alias("place"), "col.match_id", "col.score"
        )

    # High-norm vectors are top matches most often, so bias the first block towards them. This only affects speed.
    sample_probability = (
        block_size
        / 2
        * (1 / count + safe_divide(squared_norm("vector"), lit(total_squared_norm)))
    )
    first_block = checkpoint(
        candidates.filter(deterministic_rand(["id"]) < sample_probability).limit(
            block_size
        )
    )
    index = _build_search_index(first_block)
    blocks = _build_candidate_blocks(
        candidates.join(broadcast(first_block.select("id")), "id", "left_anti"),
        index,
        block_size,
    )
    match_lists = checkpoint(
        _search_first_block(
            queries, index, k, _collect_block_bounds(blocks, len(index.axes))
        )
    )
    all_match_lists = match_lists.select("id", "match_id", "score").union(
        _search_blocks(match_lists, blocks, index, k)
    )
    matches = all_match_lists.select("id", inline(arrays_zip("match_id", "score")))
    return top_n_per_group(matches, ["id"], [desc("score"), "match_id"], k).select(
        "id", "place", "match_id", "score"
    )


def _build_search_index(block: DataFrame) -> _SearchIndex:
    table = block.select("id", "vector").toArrow().sort_by("id")
    vectors = to_matrix(table["vector"], len(table["vector"][0]))
    axes = np.linalg.eigh(vectors.T @ vectors).eigenvectors
    return _SearchIndex(
        axes,
        block.sparkSession.sparkContext.broadcast(
            boxes.build_boxes(table["id"].to_numpy(), vectors @ axes)
        ),
    )


def _build_candidate_blocks(
    candidates: DataFrame, index: _SearchIndex, block_size: int
) -> DataFrame:
    """Sort candidates by nearest first-block box, split them into fixed-size blocks, and build boxes per ``block``."""

    def assign_nearest_box(vectors: pa.Array) -> pa.Array:
        return pa.array(
            boxes.find_nearest_box(index.rotate(vectors), index.first_block.value)
        )

    def build_block_boxes(block_rows: pa.Table) -> pa.Table:
        box_table = boxes.build_boxes(
            block_rows["id"].to_numpy(), index.rotate(block_rows["vector"])
        )
        return box_table.append_column(
            "block", pa.repeat(block_rows["block"][0], len(box_table))
        )

    with_nearest_box = candidates.withColumn(
        "near", arrow_udf(assign_nearest_box, "bigint")("vector")
    )
    ordered = with_row_index(with_nearest_box, ["near", "vector", "id"])
    blocks = ordered.withColumn("block", floor(col("position") / block_size)).groupBy(
        "block"
    )
    return checkpoint(
        blocks.applyInArrow(build_block_boxes, f"{boxes.BOXES_SCHEMA}, block bigint")
    )


def _collect_block_bounds(blocks: DataFrame, dim: int) -> pa.Table:
    """Collect each block's bounding box to the driver: one small row per block, about 10,000 at the ALS id limit."""
    bounds = blocks.groupBy("block").agg(
        array(*(F.min(col("low")[axis]) for axis in range(dim))).alias("low"),
        array(*(F.max(col("high")[axis]) for axis in range(dim))).alias("high"),
        F.max("reach").alias("reach"),
    )
    return bounds.toArrow()


def _build_match_lists(
    queries: pa.RecordBatch,
    thresholds: np.ndarray,
    match_ids: np.ndarray,
    scores: np.ndarray,
) -> dict[str, pa.Array]:
    is_match = scores > thresholds[:, None]
    return {
        "id": queries["id"],
        "match_id": to_lists(match_ids, is_match),
        "score": to_lists(scores, is_match),
    }


def _search_first_block(
    queries: DataFrame, index: _SearchIndex, k: int, bounds: pa.Table | None = None
) -> DataFrame:
    """Return each query's top ``k`` matches in the broadcast block.

    With ``bounds``, also return the score threshold, ``to_beat``, and the ``blocks`` that could exceed it.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_QUERIES_PER_BATCH)
        ):
            vectors = index.rotate(chunk["vector"])
            thresholds = np.full(len(chunk), -np.inf)
            match_ids, scores = boxes.search(
                vectors, thresholds, index.first_block.value, k
            )
            columns = _build_match_lists(chunk, thresholds, match_ids, scores)
            if bounds is not None:
                can_improve = (
                    boxes.score_upper_bounds(vectors, bounds) > scores[:, -1]
                ).T
                blocks = to_lists(
                    np.broadcast_to(bounds["block"], can_improve.shape), can_improve
                )
                columns |= {
                    "vector": chunk["vector"],
                    "to_beat": scores[:, -1],
                    "blocks": blocks,
                }
            yield pa.record_batch(columns)

    routing_fields = (
        ""
        if bounds is None
        else ", vector array<float>, to_beat double, blocks array<bigint>"
    )
    return queries.select("id", "vector").mapInArrow(
        search, _MATCH_LISTS_SCHEMA + routing_fields
    )


def _search_blocks(
    match_lists: DataFrame, blocks: DataFrame, index: _SearchIndex, k: int
) -> DataFrame:
    """Search each block with the queries routed to it. Hot blocks are replicated across tasks to reduce skew."""
    routed_queries = match_lists.select(
        "id", "vector", "to_beat", explode("blocks").alias("block")
    )
    salt_counts = routed_queries.groupBy("block").agg(
        ceil(F.count("*") / (_QUERIES_PER_BATCH * _BATCHES_PER_TASK)).alias("slices")
    )
    salt_counts = broadcast_if_small(checkpoint(salt_counts))
    salted = routed_queries.join(salt_counts, "block").withColumn(
        "slice", pmod(xxhash64("id"), "slices")
    )
    replicated = blocks.join(salt_counts, "block").withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )

    def search(queries: pa.Table, box_table: pa.Table) -> pa.Table:
        box_table = box_table.sort_by([("reach", "descending")])
        results = []
        for chunk in queries.to_batches(_QUERIES_PER_BATCH):
            thresholds = chunk["to_beat"].to_numpy()
            results.append(
                pa.table(
                    _build_match_lists(
                        chunk,
                        thresholds,
                        *boxes.search(
                            index.rotate(chunk["vector"]), thresholds, box_table, k
                        ),
                    )
                )
            )
        return pa.concat_tables(results)

    grouped_queries, grouped_blocks = (
        df.drop("slices").groupBy("block", "slice") for df in (salted, replicated)
    )
    return grouped_queries.cogroup(grouped_blocks).applyInArrow(
        search, _MATCH_LISTS_SCHEMA
    )
