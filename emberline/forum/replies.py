"""Reconstruct reply chains by resolving each comment's parent and root."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substr,
    when,
)

from emberline.forum.copies import first_copies
from emberline.forum.records import DELETED_AUTHOR
from emberline.operators.joins import salted_join
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study

FIELDS = ("id", "post_id", "author", "parent_id")
_COMMENT_PREFIX = "t1_"


def _with_parents(comments: DataFrame) -> DataFrame:
    """Deduplicate comments and join their parents. ``named`` is the referenced id; ``parent`` is null if unmatched."""
    parent_id = col("parent_id")
    parent_comment_id = when(
        parent_id.startswith(_COMMENT_PREFIX),
        substr(parent_id, lit(len(_COMMENT_PREFIX) + 1)),
    )
    deduplicated = checkpoint(
        first_copies(comments).select(
            "id", "post_id", "author", parent_comment_id.alias("named")
        )
    )
    parents = deduplicated.select("id", "author").toDF("parent", "parent_author")
    return checkpoint(
        salted_join(deduplicated, parents, "named", "parent", "left", ["id"])
    )


def _resolve_roots(with_parents: DataFrame) -> DataFrame:
    """Return ``root_id``, ``hops`` and ``is_broken`` for each comment that resolves to a root.

    Uses pointer jumping, so a chain of n comments takes about log n iterations. Once an iteration resolves no new
    comments, only cycles and their descendants remain.
    """
    is_root = col("parent").isNull()
    pointers = with_parents.select(
        "id",
        coalesce("parent", "id").alias("root_id"),
        (~is_root).cast("bigint").alias("hops"),
        when(is_root, col("named").isNotNull()).alias("is_broken"),
    )
    is_unresolved = col("is_broken").isNull()
    previous_count = None
    while (unresolved_count := pointers.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        ancestors = pointers.toDF("ancestor", "further", "further_hops", "ends_broken")
        joined = salted_join(
            pointers.filter(is_unresolved),
            ancestors,
            "root_id",
            "ancestor",
            spread_by=["id"],
        )
        next_pointers = joined.select(
            "id", "further", col("hops") + col("further_hops"), "ends_broken"
        )
        pointers = checkpoint(
            pointers.filter(~is_unresolved).union(next_pointers).hint("rebalance")
        )
        previous_count = unresolved_count
    return pointers.filter(~is_unresolved)


def reply_chains(comments: DataFrame) -> Study:
    """Return each cleaned comment with its parent's author, reply count and position in its reply chain.

    A chain is broken if its root references a missing parent comment. Comments in a cycle and their descendants have
    no root, so their chain columns are null. The ``answers`` table counts replies per author and parent author, where
    both are known.
    """
    with_parents = _with_parents(comments)
    roots = _resolve_roots(with_parents)
    reply_counts = with_parents.groupBy(col("parent").alias("id")).agg(
        count("*").alias("replies")
    )
    with_roots = checkpoint(
        with_parents.join(reply_counts, "id", "left")
        .fillna(0, ["replies"])
        .join(roots, "id", "left")
    )

    has_author = col("author") != DELETED_AUTHOR
    chain_stats = with_roots.groupBy(col("root_id").alias("chain")).agg(
        count("*").alias("chain_size"),
        count_distinct(when(has_author, col("author"))).alias("chain_authors"),
    )
    result = salted_join(
        with_roots, chain_stats, "root_id", "chain", "left", ["id"]
    ).select(
        *("id", "post_id", "author", "parent_author", "replies", "root_id"),
        col("hops").cast("int"),
        *("chain_size", "chain_authors", "is_broken"),
    )
    by_author_pair = with_parents.filter(
        has_author & (col("parent_author") != DELETED_AUTHOR)
    ).groupBy("author", "parent_author")
    return Study(
        result, tables={"answers": by_author_pair.agg(count("*").alias("replies"))}
    )
