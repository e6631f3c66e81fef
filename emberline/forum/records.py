"""The three forum record kinds and their field cleaning rules. Batch and streaming inputs produce the same rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lower, regexp_replace, when
from pyspark.sql.types import StructField, StructType

from emberline.functions import payloads
from emberline.functions.columns import ColumnOrName, or_default
from emberline.functions.text import (
    DELETION_MARKERS,
    SPACE,
    decode_entities,
    normalize_whitespace,
)
from emberline.plans.layout import evaluate_once
from emberline.streaming.brokers import ARRIVAL_ORDER

DELETED_AUTHOR = "[deleted]"
# Matches a link, or else consumes the span that failed to match to keep the search linear. Group 2 restores that span.
_LINK = r"\[([^\]]++)\]\([^)]++\)|(\[[^\]]++(?:\]\([^)]*+\z)?)"


@dataclass(frozen=True, eq=False)
class RecordKind:
    """Topics, dataset and fields for a record kind. ``content_type`` determines the kind, regardless of source topic."""

    content_type: str
    raw_topic: str
    processed_topic: str
    dataset: str
    fields: Sequence[str]


POST = RecordKind(
    content_type="post",
    raw_topic="posts",
    processed_topic="posts.processed",
    dataset="posts",
    fields="""
    id title selftext author community community_normalized community_id created_utc url permalink domain
    link_flair_text author_flair_text distinguished media_type score num_comments total_awards_received gilded
    image_count upvote_ratio is_self is_video over_18 spoiler stickied edited locked archived has_media image_urls
    content_type ingested_at
    """.split(),
)
COMMENT = RecordKind(
    content_type="comment",
    raw_topic="comments",
    processed_topic="comments.processed",
    dataset="comments",
    fields="""
    id body author community community_normalized community_id post_id post_title link_id parent_id created_utc
    permalink distinguished author_flair_text score depth total_awards_received gilded controversiality is_top_level
    is_submitter stickied edited is_deleted content_type ingested_at
    """.split(),
)
UPDATE = RecordKind(
    content_type="post_update",
    raw_topic="updates",
    processed_topic="updates.processed",
    dataset="post_updates",
    fields="""
    id community created_utc updated_at original_score original_num_comments updated_score updated_num_comments
    score_growth original_upvote_ratio updated_upvote_ratio content_type
    """.split(),
)
RECORD_KINDS = (POST, COMMENT, UPDATE)
ALL_FIELDS = tuple(dict.fromkeys(name for kind in RECORD_KINDS for name in kind.fields))
RAW_TOPICS = tuple(kind.raw_topic for kind in RECORD_KINDS)


def clean_markup(text: ColumnOrName) -> Column:
    """Convert forum markup to plain text: decode entities, replace links with their text, strip emphasis and URLs."""
    without_links = regexp_replace(decode_entities(text), _LINK, "$1$2")
    return normalize_whitespace(
        regexp_replace(
            regexp_replace(without_links, r"[*_~^]", ""),
            rf"(?:https?://|www\.)[^{SPACE}]+",
            "",
        )
    )


class _FieldSpec(NamedTuple):
    """Parsing and cleaning rules for a field. If ``source`` is set, the field is derived from that cleaned field."""

    reader: payloads.FieldReader = payloads.TEXT
    tidy: Callable[[Column], Column] | None = None
    source: str | None = None


_INTEGER = _FieldSpec(payloads.INTEGER, lambda number: or_default(number, 0))
_DOUBLE = _FieldSpec(payloads.DOUBLE, lambda number: or_default(number, 0.0))
_BOOLEAN = _FieldSpec(payloads.BOOLEAN, lambda flag: or_default(flag, False))

# Unlisted fields are read as strings and left unchanged.
_FIELD_SPECS = {
    **dict.fromkeys(
        ("score", "num_comments", "total_awards_received", "gilded", "image_count"),
        _INTEGER,
    ),
    **dict.fromkeys(
        (
            "depth",
            "controversiality",
            "original_score",
            "updated_score",
            "score_growth",
        ),
        _INTEGER,
    ),
    **dict.fromkeys(("original_num_comments", "updated_num_comments"), _INTEGER),
    **dict.fromkeys(
        ("upvote_ratio", "original_upvote_ratio", "updated_upvote_ratio"), _DOUBLE
    ),
    **dict.fromkeys(
        (
            "is_self",
            "is_video",
            "over_18",
            "spoiler",
            "stickied",
            "edited",
            "locked",
            "archived",
        ),
        _BOOLEAN,
    ),
    **dict.fromkeys(("has_media", "is_top_level", "is_submitter"), _BOOLEAN),
    **dict.fromkeys(
        ("title", "body"), _FieldSpec(payloads.NULLABLE_TEXT, clean_markup)
    ),
    "selftext": _FieldSpec(tidy=lambda text: or_default(clean_markup(text), "")),
    "post_title": _FieldSpec(tidy=clean_markup),
    "post_id": _FieldSpec(payloads.NULLABLE_TEXT),
    "media_type": _FieldSpec(tidy=lambda text: or_default(text, "text")),
    "author": _FieldSpec(
        tidy=lambda name: when(~name.isin("", "None"), name).otherwise(DELETED_AUTHOR)
    ),
    "image_urls": _FieldSpec(payloads.TEXT_LIST, lambda urls: coalesce(urls, array())),
    "community_normalized": _FieldSpec(
        source="community", tidy=lambda name: or_default(lower(name), "")
    ),
    "is_deleted": _FieldSpec(
        payloads.BOOLEAN,
        lambda body: or_default(body.isin("", *DELETION_MARKERS), False),
        "body",
    ),
}


def _get_field_spec(name: str) -> _FieldSpec:
    return _FIELD_SPECS.get(name, _FieldSpec())


def build_clean_schema(fields: Sequence[str]) -> StructType:
    """Build the schema of the given fields after cleaning."""
    return StructType(
        [StructField(name, _get_field_spec(name).reader.type) for name in fields]
    )


def get_required_raw_fields(fields: Sequence[str]) -> list[str]:
    """Return the raw message fields needed to produce the given cleaned fields."""
    return list(dict.fromkeys(_get_field_spec(name).source or name for name in fields))


def decode(
    messages: DataFrame, fields: Sequence[str], verbatim: Sequence[str] = ()
) -> DataFrame:
    """Parse ``content_type`` and ``fields`` from the payload, and flag valid UTF-8 JSON objects with ``is_object``.

    The ``verbatim`` fields are also added, as unmodified strings, or null if missing or not a string.
    """
    readers = {
        name: _get_field_spec(name).reader for name in get_required_raw_fields(fields)
    }
    record = payloads.json_decode(
        payloads.decode_utf8("payload"),
        readers | dict.fromkeys(["content_type", *verbatim], payloads.TEXT),
    )
    is_object = col("record").isNotNull().alias("is_object")
    return evaluate_once(messages, record=record).select(
        *messages.columns, is_object, "record.*"
    )


def tidy(decoded: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Clean the decoded fields, then add derived fields computed from the cleaned values."""
    cleaned_columns = {
        name: _get_field_spec(name).tidy(col(name))
        for name in get_required_raw_fields(fields)
        if _get_field_spec(name).tidy
    }
    derived_columns = {
        name: _get_field_spec(name).tidy(col(_get_field_spec(name).source))
        for name in fields
        if _get_field_spec(name).source
    }
    return decoded.withColumns(cleaned_columns).withColumns(derived_columns)


def clean_records(
    messages: DataFrame, kind: RecordKind, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the arrival time, position and cleaned fields of messages of one kind, without deduplicating.

    Missing or invalid numbers default to 0 and booleans to false. Pass a subset of ``fields`` to skip parsing
    the rest.
    """
    fields = fields or kind.fields
    candidates = messages.filter(
        payloads.may_contain_word("payload", kind.content_type)
    )
    matching_records = decode(candidates, fields).filter(
        col("content_type") == kind.content_type
    )
    return tidy(matching_records, fields).select(*ARRIVAL_ORDER, *fields)
