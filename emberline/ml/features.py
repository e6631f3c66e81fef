"""Numeric feature assembly, standardisation and principal component analysis (PCA)."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, lit, stddev_samp, when, zip_with

from emberline.functions.columns import ColumnOrName, as_column, record
from emberline.functions.numbers import finite_or_null, safe_divide
from emberline.ml.matrices import centred_blocks, to_lists
from emberline.operators.joins import join_scalar
from emberline.plans.lineage import checkpoint
from emberline.sources.constants import create_dataframe
from emberline.sources.sinks import write_parquet

FEATURES_COL = "_features"
# A standard deviation this small relative to the mean is floating-point noise in a constant feature.
_NOISE_TOLERANCE = 1e-13
_PCA_SCHEMA = "mean array<double>, components array<array<double>>, variances array<double>, total double"


def numeric_stages(columns: Sequence[str], standardised: bool = False) -> list:
    """Return pipeline stages that assemble numeric and boolean columns, which must not be null, into a vector."""
    if not standardised:
        return [VectorAssembler(inputCols=list(columns), outputCol=FEATURES_COL)]
    return [
        VectorAssembler(inputCols=list(columns), outputCol="_unscaled"),
        StandardScaler(
            inputCol="_unscaled", outputCol=FEATURES_COL, withMean=True, withStd=True
        ),
    ]


def standardise(df: DataFrame, features: Mapping[str, ColumnOrName]) -> DataFrame:
    """Add each feature under its new name with mean 0 and sample standard deviation 1. Constant features become 0."""
    input_df = checkpoint(df)
    moments = {
        f"_{name}": record(mean=avg(value), spread=stddev_samp(value))
        for name, value in features.items()
    }

    def z_score(name: str) -> Column:
        mean = col(f"_{name}.mean")
        stddev = finite_or_null(f"_{name}.spread")
        return safe_divide(
            as_column(features[name]) - mean,
            when(stddev > F.abs(mean) * _NOISE_TOLERANCE, stddev),
        ).alias(name)

    with_moments = join_scalar(
        input_df, input_df.agg(*(value.alias(name) for name, value in moments.items()))
    )
    return with_moments.select(*df.columns, *map(z_score, features))


@dataclass(frozen=True)
class Projection:
    """A mean-centred PCA model. Each row of ``components`` is one component, in descending order of variance."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, vector_col: ColumnOrName) -> Column:
        """Project non-null vectors onto the principal components."""
        mean, components = self.mean, self.components

        def project_batch(batch: pa.Array) -> pa.Array:
            projected = [block @ components.T for block in centred_blocks(batch, mean)]
            return to_lists(
                np.concatenate(projected or [np.zeros((0, len(components)))])
            )

        return arrow_udf(project_batch, "array<double>")(vector_col)

    def centred(self, vector_col: ColumnOrName) -> Column:
        return zip_with(
            vector_col, lit(self.mean.tolist()), lambda value, mean: value - mean
        )

    def explained_variance(self) -> DataFrame:
        """Return each ``component``'s ``variance``, its ``share`` of the total and the ``cumulative_share``."""
        ratios = self.variances / (self.total_variance or 1.0)
        rows = zip(
            range(1, len(ratios) + 1),
            self.variances.tolist(),
            ratios.tolist(),
            np.cumsum(ratios).tolist(),
        )
        return create_dataframe(
            rows,
            "component int, variance double, share double, cumulative_share double",
        )

    def save(self, path: str, overwrite: bool = False) -> None:
        row = (
            self.mean.tolist(),
            self.components.tolist(),
            self.variances.tolist(),
            self.total_variance,
        )
        write_parquet(create_dataframe([row], _PCA_SCHEMA), path, overwrite)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Projection":
        row = spark.read.schema(_PCA_SCHEMA).parquet(path).first()
        components = np.array(row.components).reshape(-1, len(row.mean))
        return cls(np.array(row.mean), components, np.array(row.variances), row.total)


def fit_pca(df: DataFrame, vector_col: str, dim: int, k: int = 50) -> Projection:
    """Compute the top ``min(k, dim, row count)`` principal components of arrays of ``dim`` finite numbers.

    Each task computes a partial scatter matrix with BLAS, and Spark sums them. Only the ``dim`` by ``dim``
    total is collected to the driver, regardless of the row count.
    """
    vectors_df = df.select(col(vector_col).alias("vector"))
    moments = (
        vectors_df.groupBy(lit(True))
        .agg(F.count("*"), Summarizer.mean(array_to_vector("vector")))
        .collect()
    )
    if not moments:
        return Projection(np.zeros(dim), np.zeros((0, dim)), np.zeros(0), 0.0)
    count = moments[0][1]
    mean = moments[0][2].toArray()

    def compute_scatter_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centred = (
            block
            for batch in batches
            for block in centred_blocks(batch["vector"], mean)
        )
        total = sum(block.T @ block for block in centred)
        if isinstance(total, np.ndarray):
            yield pa.record_batch({"line_no": np.arange(dim), "line": to_lists(total)})

    # Each task emits a full matrix, so a few large partitions shuffle far less data than many small ones.
    num_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    partial_sums = vectors_df.coalesce(num_partitions).mapInArrow(
        compute_scatter_matrix, "line_no bigint, line array<double>"
    )
    scatter_rows = dict(
        partial_sums.groupBy("line_no")
        .agg(Summarizer.sum(array_to_vector("line")))
        .collect()
    )
    covariance = np.array([scatter_rows[i].toArray() for i in range(dim)]) / max(
        count - 1, 1
    )

    variances, eigenvectors = np.linalg.eigh(covariance)
    num_components = min(k, dim, count)
    components = eigenvectors.T[::-1][:num_components]
    signs = np.sign(
        components[np.arange(num_components), np.abs(components).argmax(axis=1)]
    )
    return Projection(
        mean,
        components * signs[:, None],
        variances[::-1][:num_components].clip(0),
        float(np.trace(covariance)),
    )
