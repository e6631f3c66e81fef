"""Readers for CSV exports that resolve columns from each file's own header.

An initial text scan finds each file's header and detects multiline quoted fields. Both single-line and multiline
files are split across tasks, but multiline records require a shuffle. ``single_line`` assumes one record per line,
so an unclosed quote corrupts only its own line.
"""

import csv
import logging
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    get,
    lit,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from emberline.functions.columns import any_of
from emberline.functions.numbers import SCIENTIFIC_DECIMAL, full_match_or_null
from emberline.functions.times import parse_export_time
from emberline.plans.layout import evaluate_once
from emberline.plans.study import Study
from emberline.sources.constants import create_dataframe
from emberline.sources.csv_records import has_unclosed_quote, read_multiline_records
from emberline.sources.files import (
    CSV_DIALECT,
    parse_csv_fields,
    is_parquet,
    scan_lines_with_splits,
)
from emberline.sources.sinks import write_parquet

CORRUPT_RECORD = "_corrupt_record"

logger = logging.getLogger(__name__)


class _CsvLayout(NamedTuple):
    header: str
    spans_lines: bool

    @property
    def names(self) -> list[str]:
        return next(csv.reader([self.header]))


def _group_files_by_layout(
    spark: SparkSession, path: str, encoding: str, single_line: bool
) -> dict[_CsvLayout, list[str]]:
    """Group non-blank files by layout. Collects one row per file to the driver, like Spark's own file listing."""
    lines = scan_lines_with_splits(spark, path, encoding).filter(trim("line") != "")
    # Including collect_set makes Spark use hash aggregation to find each header instead of sorting the lines.
    files = lines.groupBy("split.file_path").agg(
        min_by("line", struct("split.file_block_start", "read_order")),
        array_contains(
            collect_set(lit(False) if single_line else has_unclosed_quote(col("line"))),
            True,
        ),
    )
    files_by_layout = defaultdict(list)
    for file, header, spans_lines in sorted(files.collect()):
        files_by_layout[_CsvLayout(header, spans_lines)].append(unquote(file))
    return files_by_layout


def _escape_glob_paths(files: Sequence[str]) -> list[str]:
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]


def _read_raw_records(
    spark: SparkSession, layout: _CsvLayout, files: Sequence[str], encoding: str
) -> DataFrame:
    """Read each record's raw ``line`` and string ``fields``. An extra last field is set on a field count mismatch."""
    read_records = (
        read_multiline_records if layout.spans_lines else scan_lines_with_splits
    )
    lines = read_records(spark, _escape_glob_paths(files), encoding).filter(
        ~col("line").isin(layout.header, "")
    )
    return evaluate_once(
        lines.select("line"), fields=parse_csv_fields("line", len(layout.names))
    )


def _cast_field(raw_col: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return full_match_or_null(raw_col, r"[+-]?[0-9]+").try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return full_match_or_null(
            raw_col, f"{SCIENTIFIC_DECIMAL}|NaN|[+-]?Inf(?:inity)?"
        ).try_cast(data_type)
    return (
        parse_export_time(raw_col)
        if data_type == TimestampNTZType()
        else raw_col.try_cast(data_type)
    )


def _normalize_column_name(name: str) -> str:
    return re.sub(r"[\s_]", "", name).lower()


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    aliases: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
    single_line: bool = False,
) -> Study:
    """Read CSV files into the given schema, regardless of their column order or count. No records are dropped.

    Headers match schema names or ``aliases``, ignoring case, whitespace and underscores. A field that fails to cast
    becomes null. ``_corrupt_record`` holds the raw text of records with a failed cast or the wrong field count, and of
    all records in a file with missing columns. Such files are listed in the ``incomplete_files`` report.
    """
    target_schema = StructType.fromDDL(schema)
    incomplete_files = []
    column_mapping = {**(aliases or {}), **{name: name for name in target_schema.names}}
    header_to_column = {
        _normalize_column_name(header): name for header, name in column_mapping.items()
    }
    dfs = [
        create_dataframe(
            [], StructType(list(target_schema)).add(CORRUPT_RECORD, StringType())
        )
    ]
    for layout, files in _group_files_by_layout(
        spark, path, encoding, single_line
    ).items():
        fields = {
            _normalize_column_name(name): get("fields", position)
            for position, name in enumerate(layout.names)
        }
        raw_cols = {
            name: fields[header]
            for header, name in header_to_column.items()
            if header in fields
        }
        if missing_cols := [
            name for name in target_schema.names if name not in raw_cols
        ]:
            logger.warning(
                "%d files, such as %s, have no column %s",
                len(files),
                files[0],
                ", ".join(missing_cols),
            )
            incomplete_files += [(file, missing_cols) for file in files]

        null_string = lit(None).cast("string")
        typed_cols = {
            field.name: _cast_field(
                raw_cols.get(field.name, null_string), field.dataType
            )
            for field in target_schema
        }
        records = _read_raw_records(spark, layout, files, encoding)
        records = records.withColumn(
            "values", struct(*(value.alias(name) for name, value in typed_cols.items()))
        )
        has_cast_error = any_of(
            raw_col.isNotNull() & col("values")[name].isNull()
            for name, raw_col in raw_cols.items()
        )
        is_corrupt = (
            has_cast_error
            | element_at("fields", -1).isNotNull()
            | lit(bool(missing_cols))
        )
        dfs.append(
            records.select(
                "values.*", when(is_corrupt, col("line")).alias(CORRUPT_RECORD)
            )
        )
    reports = {
        "incomplete_files": create_dataframe(
            incomplete_files, "file string, missing array<string>"
        )
    }
    return Study(reduce(DataFrame.union, dfs), reports)


def import_csv(
    scan_result: Study, output: str, flag_col: str, overwrite: bool = False
) -> DataFrame:
    """Write the result of :func:`scan_csv` to ``output/records``, flagging corrupt records in ``flag_col``.

    Returns the table as read back from storage. A ``record_counts`` report is written alongside the scan's reports.
    """
    flagged_df = scan_result.rows.withColumn(flag_col, col(CORRUPT_RECORD).isNotNull())
    written_df = write_parquet(flagged_df, f"{output}/records", overwrite)
    counts = written_df.agg(
        count("*").alias("records"), count_if(flag_col).alias(flag_col)
    )
    return Study(written_df, {**scan_result.reports, "record_counts": counts}).deliver(
        output, overwrite
    )


def scan_csv_inferred(
    spark: SparkSession, path: str, infer_types: bool = True, single_line: bool = False
) -> DataFrame:
    """Read CSV files and union them by column name. All columns are strings unless ``infer_types`` is set.

    Schema inference requires Spark's built-in reader, which reads each multiline file in a single task.
    """

    def read_file_group(layout: _CsvLayout, files: Sequence[str]) -> DataFrame:
        reader = spark.read.options(**CSV_DIALECT)
        df = reader.csv(
            _escape_glob_paths(files),
            inferSchema=infer_types,
            multiLine=layout.spans_lines,
        )
        if infer_types or not layout.spans_lines:
            return df
        fields = (
            get("fields", position).alias(name)
            for position, name in enumerate(df.columns)
        )
        return _read_raw_records(spark, layout, files, "UTF-8").select(*fields)

    files_by_layout = _group_files_by_layout(spark, path, "UTF-8", single_line)
    if not files_by_layout:
        raise ValueError(f"{path} holds no CSV header")
    dfs = [read_file_group(layout, files) for layout, files in files_by_layout.items()]
    # If a column is a string in any file, cast it to string everywhere so the union cannot coerce it to another type.
    string_cols = {name for df in dfs for name, dtype in df.dtypes if dtype == "string"}
    string_casts = {name: col(f"`{name}`").cast("string") for name in string_cols}
    aligned_dfs = [
        df.withColumns(
            {name: string_casts[name] for name in df.columns if name in string_casts}
        )
        for df in dfs
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs)


def scan_parquet_or_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read ``path`` as Parquet if it ends in ``.parquet``, otherwise as CSV with a header."""
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else scan_csv_inferred(spark, path, infer_types)
    )
