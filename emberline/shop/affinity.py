"""Market basket analysis of products purchased in the same session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from emberline.functions.columns import explode_structs, record
from emberline.operators.aggregates import row_count
from emberline.operators.joins import join_lookup, salted_join
from emberline.operators.ranking import top_n_per_group
from emberline.plans.lineage import checkpoint
from emberline.shop.events import is_purchase

_PAIR_COLUMNS = ("product_a", "product_b")
_PRODUCTS_PER_SLICE = 1_000


def _largest_baskets(basket_items: DataFrame, n: int) -> DataFrame:
    """Return each product's rows for its ``n`` largest baskets, using the same basket ordering for all products."""
    basket_sizes = basket_items.groupBy(col("basket").alias("sized")).agg(
        count("*").alias("size")
    )
    joined_df = salted_join(basket_items, basket_sizes, "basket", "sized")
    return top_n_per_group(joined_df, ["product"], [desc("size"), "basket"], n).select(
        basket_items.columns
    )


def _count_cooccurrences(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return exact co-occurrence counts (``together``) for product pairs in at least ``min_baskets`` baskets.

    Uses prefix filtering: a qualifying pair still shares a basket after each product's ``min_baskets`` - 1 largest
    baskets are excluded. Candidate pairs are generated only from the remaining rows, so a very large basket does
    not cause a row explosion. The excluded baskets are then looked up per candidate pair to complete the counts.
    """
    excluded_items = checkpoint(_largest_baskets(basket_items, min_baskets - 1))
    remaining_items = checkpoint(
        basket_items.join(excluded_items, basket_items.columns, "left_anti")
    )
    join_sides = remaining_items.toDF("basket", "product_a"), remaining_items.toDF(
        "same_basket", "product_b"
    )
    pairs = salted_join(
        *join_sides,
        "basket",
        "same_basket",
        "inner",
        ["product_a"],
        ["product_b"],
        _PRODUCTS_PER_SLICE,
    )
    candidates = checkpoint(
        pairs.filter(col("product_a") < col("product_b"))
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )

    directed_pairs = candidates.select(
        *_PAIR_COLUMNS,
        explode_structs(
            [
                record(own=own_col, other=other_col)
                for own_col, other_col in (_PAIR_COLUMNS, _PAIR_COLUMNS[::-1])
            ]
        ),
    )
    lookup_keys = salted_join(directed_pairs, excluded_items, "own", "product").select(
        *_PAIR_COLUMNS, "basket", col("other").alias("product")
    )
    excluded_counts = (
        lookup_keys.join(basket_items, basket_items.columns, "left_semi")
        .groupBy(*_PAIR_COLUMNS)
        .agg(count_distinct("basket"))
    )
    total_counts = (
        candidates.union(excluded_counts)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("count").alias("together"))
    )
    return total_counts.filter(col("together") >= min_baskets)


def compute_association_rules(events: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Compute support, confidence (both directions) and lift for product pairs in at least ``min_baskets`` baskets.

    A basket is the set of products purchased in one session. Purchases with a null session are excluded.
    """
    purchases = events.filter(is_purchase() & col("user_session").isNotNull())
    basket_items = checkpoint(
        purchases.select("user_session", "product_id")
        .toDF("basket", "product")
        .distinct()
    )
    product_counts = checkpoint(basket_items.groupBy("product").count())
    pairs = _count_cooccurrences(basket_items, min_baskets)
    for side in "ab":
        pairs = join_lookup(
            pairs,
            product_counts.toDF(f"product_{side}", f"baskets_{side}"),
            f"product_{side}",
        )
    cooccurrence_count = col("together")
    total_baskets = row_count(basket_items.select("basket").distinct())
    return pairs.select(
        *_PAIR_COLUMNS, "together", "baskets_a", "baskets_b"
    ).withColumns(
        {
            "support": cooccurrence_count / total_baskets,
            "confidence_ab": cooccurrence_count / col("baskets_a"),
            "confidence_ba": cooccurrence_count / col("baskets_b"),
            "lift": cooccurrence_count
            / col("baskets_a")
            * total_baskets
            / col("baskets_b"),
        }
    )
