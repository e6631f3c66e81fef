"""Shared training utilities for the small classifiers: a holdout split, size-limited sampling and an optimiser."""

from collections.abc import Callable, Collection

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, desc, octet_length

from emberline.llm.blocks import sanitize_text
from emberline.operators.rows import dedup_by_key, deterministic_rand
from emberline.plans.lineage import materialise_as_parquet

MAX_SAMPLE_DOCUMENTS = 20_000
MAX_SAMPLE_BYTES = 128 << 20

Parameters = dict[str, np.ndarray]


def is_held_out(id_column: str = "doc_id") -> Column:
    """Flag a third of ids as held out: those whose string form has a CRC-32 of 1 modulo 3. False for null ids."""
    return (crc32(col(id_column).cast("string")) % 3).eqNullSafe(1)


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a uniform training sample (``id``, ``text``, ``label``) of untruncated labelled documents.

    The sample has at most ``max_documents`` rows and ``max_bytes`` of text, and is independent of row order. Rows with
    a null id or label are dropped. Ids are deduplicated, keeping the highest label and the text that sorts last.
    """
    labels_df = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).dropna()
    texts_df = docs.select(
        col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labels_df = labels_df.groupBy("id").agg(F.max("label").alias("label"))
    labels_df = materialise_as_parquet(
        labels_df.join(texts_df.select("id").distinct(), "id"), "labels"
    )

    # Downsample first so the top-k merge does not receive a full k rows from every task.
    sort_keys = [deterministic_rand(["id"]), "id"]
    candidates_df = labels_df.filter(
        sort_keys[0] < (2 * max_documents + 100) / max(labels_df.count(), 1)
    )
    sample_df = texts_df.join(
        broadcast(candidates_df.orderBy(*sort_keys).limit(max_documents)), "id"
    )
    sample_df = dedup_by_key(sample_df, ["id"], [desc("text")]).withColumn(
        "size", octet_length("text")
    )
    sample_df = materialise_as_parquet(sample_df, "sample").filter(
        col("size") <= max_bytes
    )

    cumulative_df = sample_df.select(
        "id", F.sum("size").over(Window.orderBy(*sort_keys)).alias("total")
    )
    return sample_df.join(
        broadcast(cumulative_df.filter(col("total") <= max_bytes)), "id", "left_semi"
    ).drop("size")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimise(
    initial_params: Parameters,
    gradient_fn: Callable[[Parameters], Parameters],
    num_steps: int,
    rate: float,
    non_negative: Collection[str] = (),
) -> Parameters:
    """Run Adam with linear learning rate decay, clipping the ``non_negative`` parameters at zero after each step."""
    params = dict(initial_params)
    moment1, moment2 = (
        {name: np.zeros_like(value) for name, value in initial_params.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        for name, grad in gradient_fn(params).items():
            moment1[name] = 0.9 * moment1[name] + 0.1 * grad
            moment2[name] = 0.98 * moment2[name] + 0.02 * grad**2
            update = (
                moment1[name]
                / (1 - 0.9**step)
                / (np.sqrt(moment2[name] / (1 - 0.98**step)) + 1e-8)
            )
            new_value = params[name] - rate * (1 - step / (num_steps + 1)) * update
            params[name] = (
                np.maximum(new_value, 0) if name in non_negative else new_value
            )
    return params
