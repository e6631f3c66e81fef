"""Writers for Parquet, CSV, JSON and plain-text counts.

Writing to an existing output directory fails unless the caller passes ``overwrite=True``.
"""

from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import format_string

from emberline.functions.columns import ColumnOrName, as_column
from emberline.sources.files import CSV_DIALECT

_LINE_STYLES = {"tuple": "('%s', %s)", "colon": "%s: %s", "tab": "%s\t%s"}


def _create_writer(df: DataFrame, overwrite: bool) -> DataFrameWriter:
    return df.write.mode("overwrite" if overwrite else "errorifexists")


def write_parquet(
    df: DataFrame, path: str, overwrite: bool = False, files: int | None = None
) -> DataFrame:
    """Write Parquet, optionally repartitioned into ``files`` files, and return a DataFrame that reads the output."""
    _create_writer(df.repartition(files) if files else df, overwrite).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write JSON Lines, including null fields."""
    _create_writer(df, overwrite).json(path, ignoreNullFields=False)


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write CSV with a header, doubled quotes and untrimmed whitespace. Nulls and empty strings are empty fields."""
    writer = _create_writer(df, overwrite).options(**CSV_DIALECT)
    writer.csv(
        path,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_counts_text(
    df: DataFrame,
    key: ColumnOrName,
    value: ColumnOrName,
    path: str,
    style: Literal["tuple", "colon", "tab"],
    overwrite: bool = False,
) -> None:
    """Write one line per row, preserving row order, as ``('08:15', 42)``, ``08:15: 42`` or tab-separated values."""
    line = format_string(
        _LINE_STYLES[style],
        as_column(key).cast("string"),
        as_column(value).cast("string"),
    )
    _create_writer(df.select(line), overwrite).text(path)
