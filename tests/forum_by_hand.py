"""Plain Python reference implementation of forum message parsing, used to validate the Spark jobs."""

import html
import json
from decimal import Decimal, InvalidOperation

import pandas as pd
import regex

from tests.support import read_table_rows

MESSAGE_ID = ["topic", "partition_no", "offset_no"]
_MARKUP_REPLACEMENTS = [
    (r"\[([^]]+)\]\([^)]+\)", r"\1"),
    (r"[*_~^]", ""),
    (r"(https?://|www\.)\P{White_Space}+", ""),
    (r"\p{White_Space}+", " "),
]


def parse_json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads((payload or b"").decode())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def text(record: dict, name: str, missing=None, null=None):
    value = record.get(name, 0)
    return value if isinstance(value, str) else null if value is None else missing


def _strip_markup(markup: str | None) -> str | None:
    if markup is None:
        return None
    markup = html.unescape(markup)
    for pattern, replacement in _MARKUP_REPLACEMENTS:
        markup = regex.sub(pattern, replacement, markup)
    return markup.strip(" ")


def _parse_decimal(value) -> Decimal:
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        return Decimal(0)
    return number if number.is_finite() else Decimal(0)


def _parse_integer(value) -> int:
    integer = int(_parse_decimal(value))
    return integer if -(2**63) <= integer < 2**63 else 0


def _fields(record: dict) -> dict:
    author = text(record, "author")
    body = _strip_markup(text(record, "body", missing=""))
    return {
        **{name: text(record, name) for name in ("id", "community", "created_utc")},
        **{
            name: _parse_integer(record.get(name))
            for name in ("score", "num_comments", "image_count", "depth")
        },
        **{
            name: _parse_integer(record.get(name))
            for name in ("updated_score", "updated_num_comments")
        },
        **{
            name: str(record.get(name)).lower() in ("true", "1")
            for name in ("is_self", "over_18", "has_media", "is_top_level")
        },
        "upvote_ratio": float(_parse_decimal(record.get("upvote_ratio"))),
        "title": _strip_markup(text(record, "title", missing="")),
        "selftext": _strip_markup(text(record, "selftext", "", "")),
        "post_title": _strip_markup(text(record, "post_title")),
        "post_id": text(record, "post_id", missing=""),
        "media_type": text(record, "media_type", "text", "text"),
        "community_normalized": text(record, "community", "", "").lower(),
        "author": "[deleted]" if author in (None, "", "None") else author,
        "body": body,
        "is_deleted": body in ("", "[deleted]", "[removed]"),
    }


def records(data_dir: str, content_type: str) -> pd.DataFrame:
    """Return the cleaned records of the given content type, ordered by arrival time."""
    rows = []
    for message in read_table_rows(data_dir, "broker_messages"):
        record = parse_json_object(message["payload"]) or {}
        if (
            message["topic"] in ("posts", "comments", "updates")
            and record.get("content_type") == content_type
        ):
            rows.append(message | _fields(record))
    return pd.DataFrame(rows).sort_values(
        ["arrived_at", *MESSAGE_ID], ignore_index=True
    )


def as_rows(df: pd.DataFrame, columns: list[str]) -> list[list]:
    return df[columns].astype(object).where(df[columns].notna(), None).values.tolist()
