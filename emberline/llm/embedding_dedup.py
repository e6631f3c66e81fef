"""Near-duplicate embedding detection using multiprobe cross-polytope LSH, verified by exact cosine similarity.

Identical vectors are deduplicated first. Bucket sizes are computed from ids alone, and vectors are shuffled only to
buckets with other members. A pair that collides in several buckets is counted in just one, which each task determines
from the two vectors' bucket lists. Tasks therefore emit a link count and one edge per vector, and the full table of
pairs is never materialised.

Tightly clustered vectors in a dense bucket form a clique, whose internal link count follows from its size. Clique
members are compared only with vectors outside the clique.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from emberline.llm.blocks import sizes_to_offsets, segment_ids, concat_ranges, slices
from emberline.llm.cliques import find_cliques, unit_vectors
from emberline.llm.components import label_components, with_components
from emberline.llm.cross_polytope import CrossPolytopeHash
from emberline.llm.tiles import split_into_tiles, map_tiles
from emberline.operators.joins import join_lookup, salted_join
from emberline.plans.lineage import materialise_as_parquet

MIN_COSINE = 0.98
SLICE_SIZE = 768
_DENSE_BUCKET_SIZE = 32
_VALUES_PER_BATCH = 1 << 16
_MEMBERS_PER_BATCH = 256


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    """Return the L2-normalized vectors as a float64 matrix, zero-padding shorter vectors."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(dims), dims.max()))
    matrix[segment_ids(dims), concat_ranges(0, dims)] = (
        unit_vectors(vectors).flatten().to_numpy()
    )
    return matrix


def _add_buckets(
    hashing: CrossPolytopeHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            same_dim_batch = batch.filter(dims == dim)
            for row_slice in slices(
                np.full(len(same_dim_batch), dim), _VALUES_PER_BATCH
            ):
                rows = same_dim_batch[row_slice]
                bucket_ids = hashing.buckets(
                    _normalize_rows(rows["vector"]), rows["scope"].to_numpy()
                )
                bucket_lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.full(len(rows), bucket_ids[0].size)),
                    bucket_ids.ravel(),
                )
                yield rows.append_column("buckets", bucket_lists)


def _find_pairs_owned_by_bucket(
    bucket_ids: np.ndarray,
    bucket: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return the indices of the pairs assigned to this bucket.

    A pair is assigned to the first hash table in which either vector probes the other's primary bucket. If both do,
    the lower bucket id is used.
    """
    unassigned, owned = np.arange(len(left_idx)), []
    for probes in bucket_ids.transpose(1, 2, 0):
        left, right = left_idx[unassigned], right_idx[unassigned]
        left_primary, right_primary = probes[0][left], probes[0][right]
        hits_left = np.any([probe[right] == left_primary for probe in probes], axis=0)
        hits_right = np.any([probe[left] == right_primary for probe in probes], axis=0)
        owned.append(
            unassigned[
                hits_left
                & (left_primary == bucket[left])
                & ~(hits_right & (right_primary < left_primary))
            ]
        )
        unassigned = unassigned[~(hits_left | hits_right)]
    return np.concatenate(owned)


def _link_in_tiles(
    tables: int, min_cosine: float, members: pa.RecordBatch, tile: np.ndarray
) -> pa.RecordBatch:
    columns = (
        "node",
        "clique",
        "copies",
        "bucket",
        "own_slice",
        "low_slice",
        "high_slice",
    )
    node, clique, copies, bucket, own_slice, low_slice, high_slice = (
        members[name].to_numpy() for name in columns
    )
    bucket_ids = members["buckets"].flatten().to_numpy().reshape(len(node), tables, -1)
    is_primary = (bucket_ids[:, :, 0] == bucket[:, None]).any(axis=1)
    primary_idx = np.flatnonzero(is_primary)
    vectors = _normalize_rows(members["vector"])

    is_candidate = (tile[primary_idx, None] == tile) & (
        clique[primary_idx, None] != clique
    )
    is_candidate &= (own_slice[primary_idx, None] != own_slice) | (
        low_slice == high_slice
    )
    is_candidate &= (node[primary_idx, None] < node) | ~is_primary
    left, right = np.nonzero(
        is_candidate & (vectors[primary_idx] @ vectors.T >= min_cosine)
    )
    owned = _find_pairs_owned_by_bucket(bucket_ids, bucket, primary_idx[left], right)
    left = primary_idx[left[owned]]
    right = right[owned]

    link_counts = np.bincount(left, copies[right], len(node)) + np.bincount(
        right, copies[left], len(node)
    )
    parent = clique[label_components(len(node), left, right)]
    return pa.record_batch(
        {"node": node, "parent": parent, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _find_candidate_buckets(nodes: DataFrame, num_probes: int) -> DataFrame:
    """Return (``node``, ``bucket``, ``bucket_size``) for buckets that are primary for one vector and probed by another."""
    members = nodes.select("node", posexplode("buckets").alias("probe", "bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("bucket_size"),
        bool_or(col("probe") % num_probes == 0).alias("has_host"),
    )
    # Materialise so that both sides of the join are plain shuffles and AQE can split a skewed bucket.
    candidate_buckets = materialise_as_parquet(
        bucket_stats.filter(col("has_host") & (col("bucket_size") > 1)).drop(
            "has_host"
        ),
        "buckets",
    )
    return materialise_as_parquet(
        members.drop("probe").join(candidate_buckets, "bucket"), "visits"
    )


def _find_verified_links(
    nodes: DataFrame, hashing: CrossPolytopeHash, min_cosine: float, slice_size: int
) -> DataFrame:
    """Return (``node``, ``parent``) edges connecting all linked nodes, with partial ``links`` counts to sum per node."""
    memberships = _find_candidate_buckets(nodes, hashing.probes)
    largest_buckets = memberships.groupBy("node").agg(
        F.max(struct("bucket_size", "bucket")).alias("largest")
    )
    candidates = materialise_as_parquet(
        nodes.select("node", "copies", "vector", "buckets").join(
            largest_buckets, "node"
        ),
        "visitors",
    )
    dense_nodes = candidates.filter(
        col("largest.bucket_size") > _DENSE_BUCKET_SIZE
    ).withColumn("crowd", col("largest.bucket"))
    cliques = materialise_as_parquet(find_cliques(dense_nodes, min_cosine), "cliques")

    clique_counts = (
        memberships.join(cliques, "node").groupBy("bucket", "clique").count()
    )
    cores = clique_counts.groupBy("bucket").agg(
        max_by("clique", "count").alias("core"), F.max("count").alias("core_size")
    )
    members = join_lookup(
        memberships,
        materialise_as_parquet(cores, "cores"),
        "bucket",
        {"core_size": 0},
        ["node"],
    )
    # Treat a node with no clique as a singleton clique.
    members = members.join(cliques, "node", "left").withColumn(
        "clique", coalesce("clique", "node")
    )
    tiles = split_into_tiles(
        members, slice_size, col("core_size"), col("clique").eqNullSafe(col("core"))
    )
    tiles = tiles.drop("core", "core_size", "clique_links").join(
        candidates.drop("largest"), "node"
    )
    link_fn = partial(_link_in_tiles, hashing.tables, min_cosine)
    return map_tiles(
        tiles, link_fn, "node long, parent long, links long", _MEMBERS_PER_BATCH
    ).union(cliques)


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    within: str | None = None,
    hashing: CrossPolytopeHash = CrossPolytopeHash(),
    slice_size: int = SLICE_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links`` (number of other rows linked) and ``component_id`` (its component's lowest id).

    Pairs below ``min_cosine`` are never linked. The default hashing is tuned for 0.98; use more tables for lower
    thresholds. If ``within`` is set, only rows with the same non-null value in that column are compared. Vectors of
    different dimensions never link, nor do null, empty or zero vectors or those with null or non-finite elements.
    Duplicate rows link to each other. Rows with null ids also link, but a component with only null ids has a null
    ``component_id``. Other columns are ignored, and empty input returns no rows.
    """
    vector = col(vector_column)
    group_key = col(within) if within else lit(0)
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        group_key.isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    # Use a 128-bit hash of the vector as the key for joining results back to the input rows.
    digest = struct(
        *(
            xxhash64(lit(half), group_key, vector).alias(half)
            for half in ("high", "low")
        )
    )
    rows = embeddings.select(
        col(id_column).alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64(group_key, size(vector)).alias("scope"),
        vector.alias("vector"),
    )
    distinct = rows.dropna(subset="digest").groupBy(
        col("digest").alias("content"), "scope", "vector"
    )
    distinct = distinct.agg(F.min("id").alias("first_id"), count("*").alias("copies"))
    schema = StructType(list(distinct.schema)).add("buckets", ArrayType(LongType()))
    hashed = distinct.mapInArrow(partial(_add_buckets, hashing), schema)
    nodes = materialise_as_parquet(
        hashed.withColumn("node", monotonically_increasing_id()), "vectors"
    )

    edges = materialise_as_parquet(
        _find_verified_links(nodes, hashing, min_cosine, slice_size), "vector-links"
    )
    nodes_with_counts = nodes.select("node", "content", "first_id", "copies").join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    # Deduplicate edges: a clique's neighbour emits the same edge in every tile they share.
    components = with_components(
        nodes_with_counts, edges.select("node", "parent").distinct()
    )
    joined = salted_join(
        rows.select("id", "digest"),
        components,
        "digest",
        "content",
        "left",
        spread_by=["id"],
    )
    return joined.select(
        col("id").alias(id_column),
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        coalesce("component_id", "id").alias("component_id"),
    )
