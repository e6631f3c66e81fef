"""Engagement summary statistics for exploratory analysis before model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from emberline.engagement.features import POPULARITY_CLASSES, engagement_targets
from emberline.engagement.models import COUNT_TARGETS
from emberline.forum.copies import first_copies
from emberline.functions.columns import explode_structs, record
from emberline.functions.numbers import percent
from emberline.operators.aggregates import (
    correlation,
    exact_medians,
    pivot_counts,
    row_count,
)
from emberline.plans.lineage import checkpoint

POST_FIELDS = ("id", "community_normalized", "media_type")
_GROUP_KEYS = ["dimension", "group_name"]


def engagement_overview(posts: DataFrame, updates: DataFrame) -> DataFrame:
    """Summarise post volume, updated scores and comments, and popularity classes: overall, by community and by media type.

    Posts are deduplicated. All metrics except volume cover only updated posts and use each post's latest update.
    """
    labelled = checkpoint(
        first_copies(posts)
        .select(*POST_FIELDS)
        .join(engagement_targets(updates), "id", "left")
    )
    dimensions = {
        "all": lit("all"),
        "community": "community_normalized",
        "media_type": "media_type",
    }
    exploded = labelled.select(
        "*",
        explode_structs(
            [
                record(dimension=lit(dim), group_name=dimensions[dim])
                for dim in dimensions
            ]
        ),
    )

    class_columns = {f"{name.lower()}_posts": name for name in POPULARITY_CLASSES}
    stats = exploded.groupBy(_GROUP_KEYS).agg(
        count("*").alias("posts"),
        count("updated_score").alias("updated_posts"),
        *(avg(column).alias(f"mean_{name}") for name, column in COUNT_TARGETS.items()),
        correlation(*COUNT_TARGETS.values()).alias("correlation"),
        *pivot_counts("popularity", class_columns),
    )
    measures = {f"median_{name}": column for name, column in COUNT_TARGETS.items()}
    medians = (
        exact_medians(exploded, measures, _GROUP_KEYS)
        .groupBy(_GROUP_KEYS)
        .pivot("measure", [*measures])
        .max("median_value")
    )
    return stats.join(medians, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        "posts",
        percent("posts", row_count(labelled)).alias("post_pct"),
        *(
            "updated_posts",
            "mean_score",
            "median_score",
            "mean_comments",
            "median_comments",
            "correlation",
        ),
        *class_columns,
    )
