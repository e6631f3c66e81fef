"""String expressions for whitespace normalization, tokenization, keyword matching and HTML entity decoding."""

import html
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

from emberline.functions.columns import ColumnOrName, any_of, as_column

# Java's \s and \w are ASCII-only. These Unicode equivalents can be used inside a [...] character class.
SPACE = r"\p{IsWhite_Space}"
WORD = r"\p{L}\p{N}_"

# Placeholders for forum content deleted by its author or removed by a moderator.
DELETION_MARKERS = ("[deleted]", "[removed]")


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse Unicode whitespace to single spaces and trim."""
    irregular_whitespace = rf"{SPACE}(?:{SPACE}+|(?<! ))"
    return trim(regexp_replace(text, irregular_whitespace, " "))


def trim_ascii(text: ColumnOrName) -> Column:
    """Trim all ASCII whitespace, unlike ``trim``, which removes only spaces."""
    return btrim(as_column(text), lit(" \t\n\x0b\f\r"))


def ascii_words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenize text into maximal sequences of ASCII letters, preserving order and case."""
    return regexp_extract_all(text, lit(rf"\p{{Alpha}}{{{min_length},}}"), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the tokens separated by Unicode whitespace."""
    return regexp_count(text, lit(f"[^{SPACE}]+"))


def contains_any(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings (case-sensitive)."""
    return (
        as_column(text).rlike("|".join(map(re.escape, substrings)))
        if substrings
        else lit(False)
    )


def count_contained(text: ColumnOrName, substrings: Sequence[str]) -> Column:
    """Count how many of the literal substrings occur in the text, ignoring repeat occurrences."""
    return sum(
        (as_column(text).contains(substring).cast("int") for substring in substrings),
        lit(0),
    )


def matches_keyword(
    columns: Sequence[ColumnOrName], keyword: str, regex: bool = False
) -> Column:
    """Check whether any column contains the keyword (case-insensitive). An empty keyword matches every row."""
    if not keyword:
        return lit(True)
    if regex:
        matches = (as_column(column).rlike(f"(?i){keyword}") for column in columns)
    else:
        matches = (lower(column).contains(keyword.lower()) for column in columns)
    return any_of(matches).eqNullSafe(True)


def _unescape(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight significant digits, already outside Unicode's range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _unescape_batch(texts: pa.Array) -> pa.Array:
    decoded = pa.array(map(_unescape, texts.drop_null().to_pylist()), texts.type)
    return pc.replace_with_mask(texts, texts.is_valid(), decoded)


def decode_entities(text: ColumnOrName) -> Column:
    """Decode HTML5 character references once. Only strings containing an ampersand are sent to the Python UDF."""
    text = as_column(text)
    return coalesce(
        arrow_udf(_unescape_batch, "string")(when(text.contains("&"), text)), text
    )
