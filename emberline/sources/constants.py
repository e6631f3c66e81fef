"""Small DataFrames built from driver-side values, such as model coefficients or a list of labels."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_dataframe(rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return SparkSession.active().createDataFrame(table, schema)
