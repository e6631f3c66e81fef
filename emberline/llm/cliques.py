"""Clique detection in dense vector clusters, without pairwise comparisons."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, col, lit, sqrt, zip_with

from emberline.functions.vectors import squared_norm
from emberline.llm.blocks import sizes_to_offsets, segment_ids
from emberline.operators.joins import salted_join
from emberline.plans.lineage import materialise_as_parquet

# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


def unit_vectors(vectors: pa.Array) -> pa.Array:
    """L2-normalise non-zero vectors in double precision, rescaling first to avoid overflow and underflow."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(sizes)
    vector_ids = segment_ids(sizes)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[vector_ids]
    return pa.ListArray.from_arrays(
        offsets, values / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[vector_ids]
    )


def find_cliques(members: DataFrame, min_cosine: float) -> DataFrame:
    """Find cliques of (``node``, ``crowd``, ``vector``, ``copies``) rows near their cluster's (``crowd``) centroid.

    Vectors within half the threshold angle of the centroid are within the threshold angle of each other. Returns each
    such ``node``, its ``clique`` (the smallest node ID) and ``clique_links`` (the other members' total ``copies``).
    """
    unit_vector = arrow_udf(unit_vectors, "array<double>")("vector").alias("unit")
    members = materialise_as_parquet(
        members.select("node", "crowd", "copies", unit_vector), "crowds"
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector("unit")))
    centroids = members.groupBy(col("crowd").alias("around")).agg(mean.alias("centre"))
    dot_product = aggregate(
        zip_with("unit", "centre", lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
    is_near_centroid = dot_product > (math.sqrt((1 + min_cosine) / 2) + _MARGIN) * sqrt(
        squared_norm("centre")
    )
    clique_members = salted_join(
        members, centroids, "crowd", "around", spread_by=["node"]
    ).filter(is_near_centroid)
    clique_members = materialise_as_parquet(
        clique_members.select("node", "crowd", "copies"), "cliques"
    )

    totals = (
        clique_members.groupBy("crowd")
        .agg(F.min("node"), F.sum("copies"))
        .toDF("of", "clique", "total")
    )
    joined = salted_join(clique_members, totals, "crowd", "of", spread_by=["node"])
    return joined.select(
        "node", "clique", (col("total") - col("copies")).alias("clique_links")
    )
