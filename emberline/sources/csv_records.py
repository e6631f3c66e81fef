"""Reassemble CSV records with multiline quoted fields across input splits.

A task cannot tell whether its split starts inside a quoted field, so it evaluates both start states. One summary row
per split then resolves the actual start state and the number of preceding records (Ge et al., 2019).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from emberline.operators.joins import join_lookup
from emberline.plans.lineage import materialise_as_parquet
from emberline.sources.files import scan_lines_with_splits

# A quote opens a quoted field only at the start of the field. Elsewhere in unquoted text it is a literal character.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,\r]*+[,\r])*+"{_QUOTED_TEXT_PATTERN}\z'
)
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}")?+[^,\r]*+'
_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}"
# Parser start states. Each names a column that tracks whether a line or split ends inside quotes given that start.
_QUOTE_STATES = ("outside", "inside")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field, assuming it starts a record."""
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def _accumulate_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row state transitions into cumulative quote states (a prefix scan).

    A transition with the same result for both start states resets the state. Any other preserves or toggles it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggle = col("outside").cast("long")
    toggle_counts = transitions.withColumn("flips", F.sum(toggle).over(running_window))
    toggles_before_reset = F.max(
        when(col("outside") == col("inside"), col("flips") - toggle)
    ).over(running_window)
    states = {
        state: (col("flips") - coalesce(toggles_before_reset, lit(start))) % 2 != 0
        for start, state in enumerate(_QUOTE_STATES)
    }
    return toggle_counts.withColumns(states).drop("flips")


def _with_line_states(lines: DataFrame) -> DataFrame:
    """Add each line's end state and the running count of completed records (``ended``) for both split start states."""
    line = col("line")
    split_window = Window.partitionBy("split").orderBy("read_order")
    transitions = {
        "outside": has_unclosed_quote(line),
        "inside": has_unclosed_quote(concat(lit('"'), line)),
    }

    def build_line_state(starts_inside: bool, state: str) -> Column:
        completed_count = count_if(~col(state)).over(
            split_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_complete_record = ~col(state) & ~lag(state, default=starts_inside).over(
            split_window
        )
        return struct(
            col(state).alias("is_open"),
            completed_count.alias("ended"),
            is_complete_record.alias("is_whole"),
        )

    cumulative_states = _accumulate_quote_states(
        lines.withColumns(transitions), split_window
    )
    return cumulative_states.withColumns(
        {
            state: build_line_state(bool(start), state)
            for start, state in enumerate(_QUOTE_STATES)
        }
    )


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's ``starts_inside`` flag and the counts of records completed ``before`` it and ``in_file``."""
    file_window = Window.partitionBy("split.file_path")
    ordered_window = file_window.orderBy("split.file_block_start")
    splits = lines.groupBy("split").agg(
        *(
            max_by(f"{state}.is_open", "read_order").alias(state)
            for state in _QUOTE_STATES
        ),
        *(F.max(f"{state}.ended").alias(f"ended_{state}") for state in _QUOTE_STATES),
    )
    splits = _accumulate_quote_states(splits, ordered_window).withColumn(
        "starts_inside", lag("outside", default=False).over(ordered_window)
    )
    completed_count = when(col("starts_inside"), col("ended_inside")).otherwise(
        col("ended_outside")
    )
    record_offset = F.sum(completed_count).over(ordered_window) - completed_count
    file_total = F.sum(completed_count).over(file_window)
    return splits.select(
        "split",
        "starts_inside",
        record_offset.alias("before"),
        file_total.alias("in_file"),
    )


def read_multiline_records(
    spark: SparkSession, paths: Sequence[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read the raw text of each record, including headers, into ``line``. Blank lines between records are skipped.

    No task holds more than one split or record. If a quote is never closed, each line from there on is its own record.
    """
    # Materialise the lines because a second scan might use different split boundaries.
    lines = materialise_as_parquet(
        _with_line_states(
            scan_lines_with_splits(spark, paths, encoding, line_end="\n")
        ),
        "csv-lines",
    )
    resolved_lines = join_lookup(
        lines,
        materialise_as_parquet(_compute_split_start_states(lines), "csv-splits"),
        "split",
        spread_by=["read_order"],
    )
    state = when(col("starts_inside"), col("inside")).otherwise(col("outside"))
    record_number = col("before") + state["ended"] + state["is_open"].cast("long")
    is_single_line = state["is_whole"] | (record_number > col("in_file"))

    fragments = sort_array(
        collect_list(struct("split.file_block_start", "read_order", "line"))
    )
    multiline_records = resolved_lines.filter(~is_single_line).groupBy(
        "split.file_path", record_number
    )
    multiline_records = multiline_records.agg(
        array_join(fragments["line"], "\n").alias("line")
    )
    records = (
        resolved_lines.filter(is_single_line)
        .select("line")
        .union(multiline_records.select("line"))
    )

    # An unquoted carriage return also terminates a record.
    cr_delimited_records = when(
        col("line").contains("\r"), regexp_extract_all("line", lit(_RECORD_PATTERN), 0)
    )
    return records.select(
        explode(cr_delimited_records.otherwise(array("line"))).alias("line")
    ).filter(col("line") != "")
