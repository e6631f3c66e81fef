"""Helpers shared by the tests."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.sources.tables import SCHEMAS

_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        math.inf if math.isnan(value) else round(min(value, 1e308), 6)
        for value in floats
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring row order and floating-point rounding error."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame's column names, types and rows match the result of the DuckDB statement."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in actual.dtypes
        ]
        assert columns == list(zip(expected.columns, map(str, expected.types)))
        assert_rows(actual, expected.fetchall())


def sql_to_pandas(statement: str, data_dir: str | Path) -> pd.DataFrame:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(statement).df()


def write_table(path: Path, table_name: str, rows: Iterable[Sequence | dict]) -> None:
    """Write rows (sequences or dicts) to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def create_data_dir(data_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write the given input tables to a data directory and return its path."""
    for table_name, rows in tables.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_output_lines(output_dir: Path) -> list[str]:
    """Read all lines from a Spark output directory in part-file order."""
    return [
        line
        for part_file in sorted(output_dir.glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def read_report(output_dir: Path, report_name: str) -> list[dict]:
    return [
        json.loads(line)
        for line in read_output_lines(output_dir / "reports" / report_name)
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def z_scores(values: np.ndarray) -> np.ndarray:
    stddev = values.std(axis=0, ddof=1)
    return (values - values.mean(axis=0)) / np.where(stddev > 0, stddev, np.inf)


def nearest_centroid_agreement(points: np.ndarray, clusters: np.ndarray) -> float:
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return np.mean(
        distances[np.arange(len(points)), assignments] <= distances.min(axis=1) + 1e-9
    )


def brute_force_silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    _, assignments = np.unique(clusters, return_inverse=True)
    sizes, scores = np.bincount(assignments), []
    for point, cluster in zip(points, assignments):
        distance_sums = np.bincount(assignments, ((points - point) ** 2).sum(axis=1))
        intra_distance = distance_sums[cluster] / max(sizes[cluster] - 1, 1)
        inter_distance = np.delete(distance_sums / sizes, cluster).min()
        scores.append(
            0.0
            if sizes[cluster] == 1
            else (inter_distance - intra_distance) / max(intra_distance, inter_distance)
        )
    return np.mean(scores)


def brute_force_auc(is_positive: pd.Series, scores: pd.Series) -> float:
    score_diffs = (
        scores[is_positive].to_numpy()[:, None] - scores[~is_positive].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2
