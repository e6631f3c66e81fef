"""Parsers for a DataFrame with a ``line`` column, ordered from strictest to most lenient.

A well-formed line looks like ``03-09 08:15:02.120 41 42 W Radio: weak signal``: date, time, process, thread,
level, tag and message. Each parser accepts different lines, so their counts differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    try_make_timestamp_ntz,
    upper,
    when,
)

from emberline.functions.columns import or_default
from emberline.functions.text import WORD, trim_ascii
from emberline.plans.layout import evaluate_once

UNKNOWN = "UNKNOWN"
LEVEL_NAMES = {"I": "INFO", "W": "WARNING", "D": "DEBUG", "E": "ERROR", "V": "VERBOSE"}

# Log line patterns. The strict pattern captures minute, process id, level and tag.
_STRICT_PATTERN = (
    r"\A\d\d-\d\d\s+(\d\d:\d\d):\d\d\.\d{3}\s+(\d+)\s+\d+\s+([IWDEV])\s+([^:]+):"
)
_SEARCH_MINUTE_PATTERN = r"\d\d-\d\d\s(\d\d:\d\d)"
_SEARCH_MINUTE_LEVEL_PATTERN = (
    r"\d\d-\d\d\s(\d\d:\d\d:\d\d\.\d+\s+\d+\s+\d+\s+[VDIWE])\s"
)
_DATE_MINUTE_PATTERN = r"\A\s*(\d\d-\d\d\s+\d\d:\d\d):"
_FIFTH_TOKEN_LEVEL_PATTERN = r"\A\s*+(?:\S++\s++){4}([DEFIVW])(?!\S)"
_LENIENT_MINUTE_PATTERN = (
    r"(?:\d\d(?:\d\d-\d\d-\d\d[T ]|-\d\d )|(?=\d\d:\d\d:\d\d))(\d\d:\d\d)"
)
# Java lookbehind matches whole code points only if the pattern contains a non-BMP character, such as this letter.
_LEFT_WORD_BOUNDARY = f"(?<![{WORD}\N{MATHEMATICAL BOLD CAPITAL A}])"
_LEVEL_LETTER_PATTERN = rf"{_LEFT_WORD_BOUNDARY}[EWIDV](?![{WORD}])"
_BRACKETED_LEVEL_PATTERN = r"(?<=\[)(?:ERROR|WARN|WARNING|INFO|DEBUG|VERBOSE)(?=\])"
_LENIENT_LEVEL_PATTERN = (
    rf"(?i)(?=[EWIDV])({_LEVEL_LETTER_PATTERN}|{_BRACKETED_LEVEL_PATTERN})"
)


def _extract_from_line(pattern: str) -> Column:
    return regexp_extract("line", pattern, 1)


def _null_if_empty(column: str) -> Column:
    return nullif(column, lit(""))


def parse_strict(lines: DataFrame, keep_others: bool = False) -> DataFrame:
    """Parse minute, hour, level, process id and tag from well-formed lines with level I, W, D, E or V.

    Unmatched lines are dropped unless ``keep_others`` is set, in which case their parsed columns are null.
    """
    # One regex pass rewrites the line as colon-delimited fields. No field contains a colon, and unmatched lines
    # produce empty fields.
    delimited = regexp_replace("line", f"(?s){_STRICT_PATTERN}.*|.+", "$1:$2:$3:$4")
    hour, minute, pid, level, tag = (get("_parts", position) for position in range(5))
    split_df = evaluate_once(lines, _parts=split(delimited, ":"))
    is_well_formed = hour != ""
    columns = {
        "log_minute": concat_ws(":", hour, minute),
        "log_hour": hour,
        "log_level": level,
        "pid": pid,
    }
    columns = {
        name: when(is_well_formed, value)
        for name, value in {**columns, "tag": trim_ascii(tag)}.items()
    }
    return (
        (split_df if keep_others else split_df.filter(is_well_formed))
        .withColumns(columns)
        .drop("_parts")
    )


def parse_search(lines: DataFrame) -> DataFrame:
    """Search for a timestamp anywhere in each line. No tag is required, and missing fields are null.

    ``log_minute`` comes from the first date and time. ``level_minute`` and ``log_level`` come from the first timestamp
    followed by a process id, thread id and level.
    """
    extracted_df = evaluate_once(
        lines,
        log_minute=_extract_from_line(_SEARCH_MINUTE_PATTERN),
        _stamp=_extract_from_line(_SEARCH_MINUTE_LEVEL_PATTERN),
    )
    return extracted_df.select(
        *lines.columns,
        _null_if_empty("log_minute").alias("log_minute"),
        substring(_null_if_empty("_stamp"), 1, 5).alias("level_minute"),
        substring(_null_if_empty("_stamp"), -1, 1).alias("log_level"),
    )


def parse_dated(lines: DataFrame) -> DataFrame:
    """Parse each line by token position into ``log_day`` (MM-DD), ``log_minute`` and ``log_level``, which may be F.

    Missing fields are null. :func:`calendar_minute` validates the day and minute.
    """
    extracted_df = evaluate_once(
        lines,
        _stamp=_extract_from_line(_DATE_MINUTE_PATTERN),
        log_level=_extract_from_line(_FIFTH_TOKEN_LEVEL_PATTERN),
    )
    return extracted_df.select(
        *lines.columns,
        substring(_null_if_empty("_stamp"), 1, 5).alias("log_day"),
        substring(_null_if_empty("_stamp"), -5, 5).alias("log_minute"),
        _null_if_empty("log_level").alias("log_level"),
    )


def calendar_minute(year: int) -> Column:
    """Build a timestamp from ``log_day``, ``log_minute`` and ``year`` (which logs omit), or null if invalid."""
    month, day, hour, minute = (
        substring(name, start, 2).cast("int")
        for name in ("log_day", "log_minute")
        for start in (1, 4)
    )
    return try_make_timestamp_ntz(lit(year), month, day, hour, minute, lit(0))


def parse_lenient(lines: DataFrame) -> DataFrame:
    """Extract ``log_minute`` and ``log_level`` from every line, defaulting to ``UNKNOWN``.

    The timestamp may be ISO, month and day, or a bare HH:MM:SS. The level is the first standalone level letter or
    bracketed level name, upper-cased; W, WARN and WARNING remain distinct values.
    """
    return lines.withColumns(
        {
            "log_minute": or_default(
                nullif(_extract_from_line(_LENIENT_MINUTE_PATTERN), lit("")), UNKNOWN
            ),
            "log_level": or_default(
                upper(nullif(_extract_from_line(_LENIENT_LEVEL_PATTERN), lit(""))),
                UNKNOWN,
            ),
        }
    )
