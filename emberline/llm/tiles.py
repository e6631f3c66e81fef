"""Pairwise comparison within hash buckets, with task size bounded regardless of bucket skew."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from emberline.llm.blocks import rebatch_by_group

_TILE_KEYS = ("bucket", "low_slice", "high_slice")


def split_into_tiles(
    members: DataFrame,
    slice_size: int,
    core_size: Column | int = 0,
    in_core: Column | bool = False,
) -> DataFrame:
    """Replicate each (``bucket``, ``bucket_size``, ``node``) row to every tile that includes its slice.

    A bucket is hash-partitioned into slices of about ``slice_size`` members. A tile is a pair of slices, ``low_slice``
    and ``high_slice``, and ``own_slice`` is the member's slice. Any two members of a bucket therefore share a tile,
    and a small bucket is a single tile.

    The ``core_size`` members flagged by ``in_core`` need not be compared with each other. Their slices are paired only
    with non-core slices, so the cost of a large core is linear in its size rather than quadratic.
    """
    core_size = lit(core_size)
    in_core = lit(in_core)
    node_hash = xxhash64("node")
    non_core_size = col("bucket_size") - core_size
    non_core_slices = ceil(non_core_size / slice_size)
    core_slices = ceil(
        core_size / least(greatest(non_core_size, sqrt(core_size)), lit(slice_size))
    )
    own_slice = when(in_core, non_core_slices + pmod(node_hash, core_slices)).otherwise(
        pmod(node_hash, non_core_slices)
    )
    paired_slices = sequence(
        lit(0),
        when(in_core, non_core_slices).otherwise(non_core_slices + core_slices) - 1,
    )
    replicated = (
        members.filter(non_core_size > 0)
        .withColumn("own_slice", own_slice)
        .withColumn("other_slice", explode(paired_slices))
    )
    tile_columns = {
        "low_slice": least("own_slice", "other_slice"),
        "high_slice": greatest("own_slice", "other_slice"),
    }
    return replicated.withColumns(tile_columns).drop("bucket_size", "other_slice")


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
    batch_size: int,
) -> DataFrame:
    """Call ``compare`` with the members of complete tiles and their tile indices. Small tiles are batched together."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for members, tile_idx in rebatch_by_group(batches, _TILE_KEYS, batch_size):
            if len(matches := compare(members, tile_idx)):
                yield matches

    return (
        tiles.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(compare_partition, schema)
    )
