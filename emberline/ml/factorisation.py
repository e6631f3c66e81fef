"""Matrix factorisation by alternating least squares (ALS), with support for 64-bit ids."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    count,
    lit,
    zip_with,
)

from emberline.ml.matching import top_matches
from emberline.operators.aggregates import row_count
from emberline.operators.joins import join_lookup
from emberline.operators.ranking import index_distinct_values
from emberline.operators.rows import DEFAULT_SEED
from emberline.plans.concurrency import run_concurrently
from emberline.plans.layout import choose_partition_count
from emberline.plans.lineage import checkpoint
from emberline.sources.constants import create_dataframe
from emberline.sources.sinks import write_parquet

_ID_COLUMNS = ("user_id", "product_id")
_VECTORS_SCHEMA = "id bigint, vector array<float>"
_MIN_VECTORS_PER_TASK = 1_000
_MIN_RATINGS_PER_BLOCK = 25_000
_TARGET_RATINGS_PER_BLOCK = 10_000_000
# MLlib keeps a buffer for every pair of a user block and a product block in every task.
MAX_BLOCK_PAIRS = 1_000_000


@dataclass(frozen=True)
class Factors:
    """User and product latent factors, one ``vector`` per ``id``. A pair's score is their inner product."""

    users: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_id`` and ``product_id``; null if either was unseen in training."""
        scored = pairs
        for key, vectors in zip(_ID_COLUMNS, (self.users, self.products)):
            scored = join_lookup(
                scored,
                vectors.toDF(key, f"_{key}_vector"),
                key,
                spread_by=pairs.columns,
            )
        terms = zip_with(
            "_user_id_vector",
            "_product_id_vector",
            lambda user, product: user.cast("double") * product,
        )
        return scored.select(
            *pairs.columns,
            aggregate(terms, lit(0.0), lambda acc, x: acc + x).alias("prediction"),
        )

    def recommend_products(
        self, k: int = 10, users: DataFrame | None = None
    ) -> DataFrame:
        """Return the top ``k`` products for every user, or for those in ``users``. Seen products are not excluded."""
        queries = (
            self.users
            if users is None
            else self.users.join(users.select("user_id").toDF("id"), "id", "left_semi")
        )
        return top_matches(queries, self.products, k).toDF(
            "user_id", "place", "product_id", "score"
        )

    def recommend_users(self, k: int = 10) -> DataFrame:
        """Return the top ``k`` users for every product."""
        return top_matches(self.products, self.users, k).toDF(
            "product_id", "place", "user_id", "score"
        )

    def coverage(self) -> DataFrame:
        """Return the number of ``users`` and ``products`` in the model."""
        return self.users.agg(count("*").alias("users")).withColumn(
            "products", row_count(self.products)
        )

    def save(self, path: str, overwrite: bool = False) -> None:
        write_parquet(self.users, f"{path}/users", overwrite)
        write_parquet(self.products, f"{path}/products", overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Factors":
        users, products = (
            spark.read.schema(_VECTORS_SCHEMA).parquet(f"{path}/{subdir}")
            for subdir in ("users", "products")
        )
        return cls(users, products)


def choose_block_counts(
    ratings: int, num_users: int, num_products: int, cores: int
) -> tuple[int, int]:
    """Choose the number of ALS user and product blocks, with at most ``MAX_BLOCK_PAIRS`` block pairs.

    Neither side gets more blocks than ids, and the larger side can use the budget left by the smaller one. Once the
    limit is reached, block size grows instead of block count.
    """
    target = max(
        min(cores, math.ceil(ratings / _MIN_RATINGS_PER_BLOCK)),
        math.ceil(ratings / _TARGET_RATINGS_PER_BLOCK),
    )
    smaller_count = max(
        1, min(target, num_users, num_products, math.isqrt(MAX_BLOCK_PAIRS))
    )
    larger_count = max(
        1, min(target, max(num_users, num_products), MAX_BLOCK_PAIRS // smaller_count)
    )
    return (
        (larger_count, smaller_count)
        if num_users >= num_products
        else (smaller_count, larger_count)
    )


def fit_factors(
    ratings: DataFrame,
    implicit: bool,
    nonnegative: bool = False,
    rank: int = 10,
    iterations: int = 10,
    regularisation: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> Factors:
    """Fit ALS on rows of ``user_id``, ``product_id`` and ``rating``, as explicit ratings or implicit feedback.

    ``ratings`` is read several times, so checkpoint it first if it is expensive to compute. Extra columns are only
    used to distribute duplicate rows across tasks.

    MLlib requires 32-bit ids, so ids are mapped to dense indices, which unlike hashes cannot collide.
    """
    spark = ratings.sparkSession
    id_mappings = run_concurrently(
        spark,
        [
            partial(index_distinct_values, ratings, key, f"{key}_no")
            for key in _ID_COLUMNS
        ],
    )
    # Zero-weight feedback is equivalent to none, but makes MLlib's equations singular for an id with no other feedback.
    train_df = ratings.filter(col("rating") != 0) if implicit else ratings
    num_ratings, *id_counts = run_concurrently(
        spark, [df.count for df in (train_df, *id_mappings)]
    )
    for key, id_mapping in zip(_ID_COLUMNS, id_mappings):
        train_df = join_lookup(train_df, id_mapping, key)

    user_blocks, product_blocks = choose_block_counts(
        num_ratings, *id_counts, spark.sparkContext.defaultParallelism
    )
    estimator = ALS(
        userCol="user_id_no",
        itemCol="product_id_no",
        implicitPrefs=implicit,
        nonnegative=nonnegative,
        rank=rank,
        maxIter=iterations,
        regParam=regularisation,
        numUserBlocks=user_blocks,
        numItemBlocks=product_blocks,
        seed=seed,
    )
    factor_dfs = [create_dataframe([], _VECTORS_SCHEMA)] * 2
    if num_ratings:
        model = estimator.fit(train_df)
        factor_dfs = [model.userFactors, model.itemFactors]

    def restore_original_ids(
        key: str, id_mapping: DataFrame, num_ids: int, vectors: DataFrame
    ) -> DataFrame:
        joined = id_mapping.join(
            vectors.toDF(f"{key}_no", "vector"), f"{key}_no", "left"
        )
        vector = coalesce("vector", array_repeat(lit(0.0).cast("float"), rank))
        num_partitions = choose_partition_count(spark, num_ids, _MIN_VECTORS_PER_TASK)
        return checkpoint(
            joined.select(col(key).alias("id"), vector.alias("vector")).repartition(
                num_partitions, "id"
            )
        )

    restore_args = zip(_ID_COLUMNS, id_mappings, id_counts, factor_dfs)
    return Factors(
        *run_concurrently(
            spark, [partial(restore_original_ids, *args) for args in restore_args]
        )
    )
