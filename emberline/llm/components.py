"""Distributed connected components over an edge table that need not fit on one machine.

Iterations alternate partition-local union-find with pointer jumping, based on the small-star and large-star
operations of Kiveris et al. (2014).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from emberline.llm.blocks import rebatch_by_group
from emberline.operators.joins import join_lookup, salted_join
from emberline.plans.lineage import materialise_as_parquet

LINK_SCHEMA = "node long, parent long"
_LINKS_AT_ONCE = 500_000


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, given edges ``left``-``right``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def to_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Convert edges to star graphs, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    parents = nodes[
        label_components(len(nodes), endpoints[: len(left)], endpoints[len(left) :])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != parents], "parent": parents[nodes != parents]}
    )


def _merge_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for edges, _ in rebatch_by_group(batches, ["node"], _LINKS_AT_ONCE):
        yield to_star_links(edges["node"].to_numpy(), edges["parent"].to_numpy())


def _link_to_grandparents(edges: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with the grandparent, where ``parent_edges`` provides one."""
    grandparents = parent_edges.select(
        col("node").alias("parent"), col("parent").alias("above")
    )
    joined = join_lookup(edges, grandparents, "parent", spread_by=["node"])
    return joined.select("node", coalesce("above", "parent").alias("parent"))


def find_component_roots(
    edges: DataFrame, max_local_edges: int = _LINKS_AT_ONCE
) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node in ``edges``. A component's root is its smallest node.

    ``edges`` holds the (``node``, ``parent``) star graphs emitted by tasks, so each node has few parents. Edges are
    shuffled by node only, never by parent, so the root of a large component does not cause partition skew.

    A node is unresolved while it has multiple parents, or both a parent and children. Once these nodes have at most
    ``max_local_edges`` edges in total, a single task resolves them and all other nodes inherit their parent's root.
    """
    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        stars = materialise_as_parquet(
            by_node.mapInArrow(_merge_partition_links, LINK_SCHEMA), "stars"
        )
        endpoints = stars.union(stars.select("parent", lit(None))).groupBy("node")
        degrees = endpoints.agg(
            count("*").alias("ends"),
            count("parent").alias("links"),
            F.min("parent").alias("parent"),
        )
        unresolved = materialise_as_parquet(
            degrees.filter((col("links") > 0) & (col("ends") > 1)), "unsettled"
        )
        if (unresolved.agg(F.sum("links")).first()[0] or 0) <= min(
            max_local_edges, _LINKS_AT_ONCE
        ):
            break
        edges = _link_to_grandparents(stars, unresolved)

    unresolved_ids = broadcast(unresolved.select("node"))
    resolved = (
        stars.join(unresolved_ids, "node", "left_semi")
        .repartition(1)
        .mapInArrow(_merge_partition_links, LINK_SCHEMA)
    )
    resolved = materialise_as_parquet(resolved, "resolved")
    return (
        _link_to_grandparents(stars.join(unresolved_ids, "node", "left_anti"), resolved)
        .union(resolved)
        .toDF("node", "root")
    )


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component's ``root`` and ``component_id`` (its minimum ``first_id``) to (``node``, ``first_id``) rows."""
    with_roots = nodes.join(find_component_roots(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialise_as_parquet(with_roots, "components")
    component_ids = with_roots.groupBy(col("root").alias("component")).agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(
        with_roots, component_ids, "root", "component", spread_by=["node"]
    ).drop("component")
