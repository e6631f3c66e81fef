"""Customer analytics over cleaned events: behaviour, recency-frequency-monetary (RFM) segments and clusters."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    lit,
    when,
)

from emberline.functions.columns import explode_structs, first_match, record
from emberline.functions.numbers import bucketize, percent
from emberline.ml.clustering import (
    cluster_profile,
    clustering_quality,
    fit_kmeans,
    kmeans_sweep,
)
from emberline.ml.features import standardise
from emberline.operators.aggregates import pivot_counts
from emberline.operators.ranking import global_ntiles, top_k
from emberline.plans.layout import checkpoint_in_stable_order
from emberline.plans.lineage import checkpoint
from emberline.plans.study import Study
from emberline.shop.events import is_purchase, spent_cents

# Quartile scores range from 3 to 12. Each edge is the inclusive lower bound of the next segment.
SCORE_EDGES = (4, 6, 8, 10)
SCORE_SEGMENTS = ("Lost", "At Risk", "Potential", "Loyal", "Champions")
CHURN_SEGMENTS = ("At Risk", "Lost")

BEHAVIOUR_FEATURES = {
    "z_events": "event_count",
    "z_products": "products",
    "z_purchases": "purchases",
    "z_carts": "carts",
    "z_avg_price": "avg_price",
    "z_max_price": "max_price",
}


def user_metrics(events: DataFrame) -> DataFrame:
    """Aggregate activity metrics per user. ``conversion_pct`` is purchases as a percentage of the user's events."""
    user_stats = events.groupBy("user_id").agg(
        count("*").alias("event_count"),
        count_distinct("product_id").alias("products"),
        *pivot_counts("event_type", {"purchases": "purchase", "carts": "cart"}),
        avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )
    return user_stats.withColumn("conversion_pct", percent("purchases", "event_count"))


def top_spenders(events: DataFrame, k: int = 5) -> DataFrame:
    user_spend = (
        events.filter(is_purchase())
        .groupBy("user_id")
        .agg((spent_cents() / 100).alias("spend"))
    )
    return top_k(user_spend, [desc("spend"), "user_id"], k)


def rfm_metrics(events: DataFrame) -> DataFrame:
    """Compute recency, frequency (purchase count) and monetary value (total spend) per buyer.

    Recency is the number of days from the buyer's last purchase to the latest event of any type in the dataset.
    """
    # Group non-purchase events under a null user_id so that the same pass also finds their latest timestamp.
    totals = checkpoint(
        events.groupBy(when(is_purchase(), col("user_id")).alias("user_id")).agg(
            F.max("event_time").alias("latest"),
            count("*").alias("frequency"),
            (spent_cents() / 100).alias("monetary"),
        )
    )
    recency = datediff(totals.agg(F.max("latest")).scalar(), "latest").alias("recency")
    return totals.filter(col("user_id").isNotNull()).select(
        "user_id", recency, "frequency", "monetary"
    )


def rfm_rule_segments(rfm: DataFrame) -> DataFrame:
    """Segment buyers by fixed thresholds."""
    recency = col("recency")
    frequency = col("frequency")
    monetary = col("monetary")
    rules = {
        "Champion": (recency < 7) & (frequency > 5) & (monetary > 1000),
        "Loyal": (recency < 14) & (frequency > 3),
        "Potential": (recency < 30) & (frequency > 1),
        "At Risk": recency >= 30,
    }
    return rfm.withColumn("segment", first_match(rules, "New"))


def _quartile_score(higher_is_better: bool) -> Column:
    total = col("r_quartile") + col("f_quartile") + col("m_quartile")
    return 15 - total if higher_is_better else total


def rfm_quartile_segments(rfm: DataFrame, higher_is_better: bool = False) -> DataFrame:
    """Segment buyers by the sum of their exact RFM quartiles, where quartile 1 is the best for each metric.

    Note that by default the best buyers score 3 and are labelled ``Lost``. With ``higher_is_better`` the scale is
    reversed, so they score 12 and are labelled ``Champions``.
    """
    sort_keys = {
        "r_quartile": col("recency"),
        "f_quartile": -col("frequency"),
        "m_quartile": -col("monetary"),
    }
    score = _quartile_score(higher_is_better)
    return global_ntiles(rfm, "user_id", sort_keys).withColumns(
        {"rfm_score": score, "segment": bucketize(score, SCORE_EDGES, SCORE_SEGMENTS)}
    )


def rfm_segment_profile(segments: DataFrame) -> DataFrame:
    """Return the customer count, mean RFM metrics and revenue per segment."""
    return segments.groupBy("segment").agg(
        count("*").alias("customers"),
        *(
            avg(metric).alias(f"avg_{metric}")
            for metric in ("recency", "frequency", "monetary")
        ),
        F.sum("monetary").alias("revenue"),
    )


def rfm_churn_exposure(quartiles: DataFrame) -> DataFrame:
    """Return customer count and spend per quartile segment for both scoring directions, flagging churn risk."""
    scoring_structs = [
        record(
            scoring=lit(name),
            segment=bucketize(
                _quartile_score(higher_is_better), SCORE_EDGES, SCORE_SEGMENTS
            ),
        )
        for name, higher_is_better in (("best_low", False), ("best_high", True))
    ]
    segment_stats = (
        quartiles.select("frequency", "monetary", explode_structs(scoring_structs))
        .groupBy("scoring", "segment")
        .agg(
            count("*").alias("customers"),
            avg("frequency").alias("avg_frequency"),
            F.sum("monetary").alias("spend"),
        )
    )
    return segment_stats.withColumn("churn_risk", col("segment").isin(*CHURN_SEGMENTS))


def _build_behaviour_features(
    users: DataFrame, features: Mapping[str, str]
) -> DataFrame:
    return checkpoint_in_stable_order(
        standardise(users.select("user_id", *features.values()), features), ["user_id"]
    )


def cluster_users(
    users: DataFrame, k: int = 4, features: Mapping[str, str] = BEHAVIOUR_FEATURES
) -> Study:
    """Cluster the output of :func:`user_metrics` using k-means on standardised features.

    Reports: ``profile`` (size and unscaled means per cluster) and ``quality`` (cost and silhouette score).
    """
    features_df = _build_behaviour_features(users, features)
    feature_array = array(*features)
    model = fit_kmeans(features_df, feature_array, k)
    clustered_df = model.assign(features_df, feature_array)
    reports = {
        "profile": cluster_profile(clustered_df, list(features.values())),
        "quality": clustering_quality(clustered_df, list(features)),
    }
    return Study(
        clustered_df.select("user_id", *features, "cluster"),
        reports,
        {"centres": model},
    )


def sweep_user_clusters(
    users: DataFrame,
    k_values: Iterable[int] = range(2, 11),
    features: Mapping[str, str] = BEHAVIOUR_FEATURES,
) -> DataFrame:
    """Compute the k-means cost and silhouette score for each k, for use with the elbow method."""
    return kmeans_sweep(
        _build_behaviour_features(users, features), list(features), k_values
    ).withColumnRenamed("points", "users")
