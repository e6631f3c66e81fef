"""Readers for text files and delimited lines."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    decode,
    from_csv,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    transform,
)

from emberline.operators.joins import join_lookup
from emberline.operators.ranking import with_exclusive_running_total
from emberline.plans.lineage import checkpoint

# RFC 4180: a header line, quotes escaped by doubling them, and no special meaning for backslashes.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
# ``from_csv`` treats U+FFFF as a line terminator and leaks the rest into the next row, so escape it while parsing.
_ESCAPES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _decode_line(encoding: str) -> Column:
    # The text source returns each line's raw bytes without validating the encoding.
    if encoding.upper().replace("-", "") == "UTF8":
        return make_valid_utf8("value").alias("line")
    return decode(col("value").cast("binary"), encoding).alias("line")


def scan_lines_with_splits(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = "UTF-8",
    line_end: str | None = None,
) -> DataFrame:
    """Read each ``line`` with its ``split`` (file path, byte offset) and a ``read_order`` increasing within it."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, lineSep=line_end)
        .select(
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("read_order"),
            _decode_line(encoding),
        )
    )


def scan_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a text file, a directory (recursively) or a ``.parquet`` table of lines into a ``line`` column."""
    if is_parquet(path):
        return spark.read.schema("line string").parquet(path)
    return scan_lines_with_splits(spark, path, encoding).select("line")


def scan_numbered_text(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read lines like :func:`scan_text` and add ``line_id``, a zero-based index across the files in path order.

    Lines are counted per split and are not shuffled; only the counts are sorted.
    """
    if is_parquet(path):
        return spark.read.schema("line_id bigint, line string").parquet(path)
    lines = checkpoint(scan_lines_with_splits(spark, path, encoding))
    splits = lines.groupBy("split").agg(
        F.min("read_order").alias("first"), count("*").alias("lines")
    )
    with_offsets = join_lookup(
        lines,
        with_exclusive_running_total(splits, ["split"], "lines", "before"),
        "split",
    )
    return with_offsets.select(
        (col("read_order") - col("first") + col("before")).alias("line_id"), "line"
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def parse_csv_fields(line_col: str, num_fields: int, separator: str = ",") -> Column:
    """Parse a CSV record into an array of its first ``num_fields`` strings plus a corrupt-record element.

    The last element holds the raw record, or null if the record has exactly ``num_fields`` fields.
    """
    names = [f"field_{position}" for position in range(num_fields + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    unescapes = [(new, old) for old, new in reversed(_ESCAPES)]
    options = {**CSV_DIALECT, "sep": separator, "columnNameOfCorruptRecord": names[-1]}
    parsed = array(
        from_csv(_apply_replacements(col(line_col), _ESCAPES), schema, options)
    )
    return transform(
        parsed,
        lambda row: array(
            *(_apply_replacements(row[name], unescapes) for name in names)
        ),
    )[0]


def split_fields(
    lines: DataFrame,
    separator: str,
    fields: Mapping[str, int],
    quoted: bool = False,
    header: str | None = None,
) -> DataFrame:
    """Extract string fields by zero-based position from ragged delimited lines. Missing fields are null.

    With ``quoted``, separators inside double quotes are literal and empty fields are null. Lines equal to
    ``header`` are dropped wherever they occur, since concatenated files repeat the header.
    """
    if header is not None:
        lines = lines.filter(col("line") != header)
    if quoted:
        parts = parse_csv_fields("line", max(fields.values()) + 1, separator)
    else:
        parts = split(
            "line",
            "".join(char if char.isalnum() else f"\\{char}" for char in separator),
        )
    return lines.withColumns(
        {name: get(parts, position) for name, position in fields.items()}
    )
