"""Convert forum API responses for new posts into raw messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    replace,
    size,
    struct,
    transform,
    when,
)

from emberline.forum.records import (
    DELETED_AUTHOR,
    RecordKind,
    build_clean_schema,
    get_required_raw_fields,
)
from emberline.functions.columns import ColumnOrName, first_match, or_default
from emberline.functions.payloads import json_encode
from emberline.functions.text import contains_any
from emberline.functions.times import from_epoch_seconds, format_iso
from emberline.operators.rows import conformed_columns
from emberline.streaming.brokers import to_outgoing_messages

SITE = "https://forum.example"
# A URL counts as an image if it ends in one of these extensions or contains one of these hosts.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "gif", "webp", "bmp")
IMAGE_HOSTS = ("img.forum.example", "i.pics.example", "preview.forum.example")


def filter_successful_fetches(fetches: DataFrame, fetch_kind: str) -> DataFrame:
    return fetches.filter((col("fetch_kind") == fetch_kind) & (col("status") == 200))


def author_or_deleted(author: ColumnOrName) -> Column:
    return or_default(nullif(author, lit("")), DELETED_AUTHOR)


def _clean_urls(urls: Column) -> Column:
    non_empty_urls = F.filter(coalesce(urls, array()), lambda url: url != "")
    return transform(non_empty_urls, lambda url: replace(url, lit("&amp;"), lit("&")))


def image_urls(hosts: Sequence[str] = IMAGE_HOSTS) -> Column:
    """Return a listing's distinct image URLs in display order: its link and gallery, falling back to its previews."""
    is_image = col("url").rlike(
        rf"(?i)\.(?:{'|'.join(IMAGE_EXTENSIONS)})\z"
    ) | contains_any("url", hosts)
    valid_items = F.filter(
        when(col("is_gallery"), col("gallery")), lambda item: item["status"] == "valid"
    )
    gallery_urls = transform(
        valid_items,
        lambda item: when(item["u"] != "", item["u"]).otherwise(item["gif"]),
    )
    primary_urls = concat(
        when(is_image, array("url")).otherwise(array()), _clean_urls(gallery_urls)
    )
    return array_distinct(
        when(size(primary_urls) > 0, primary_urls).otherwise(
            _clean_urls(col("preview_urls"))
        )
    )


def flatten_posts(
    fetches: DataFrame, base_url: str = SITE, hosts: Sequence[str] = IMAGE_HOSTS
) -> DataFrame:
    """Build one raw post record per successful listing fetch, timestamped with the fetch time."""
    has_media = size("image_urls") > 0
    media_types = {
        "gallery": col("is_gallery"),
        "video": col("is_video"),
        "image": has_media,
        "text": col("is_self"),
    }
    return (
        filter_successful_fetches(fetches, "listing")
        .withColumn("image_urls", image_urls(hosts))
        .withColumns(
            {
                "id": col("post_id"),
                "selftext": or_default("selftext", ""),
                "author": author_or_deleted("author"),
                "created_utc": format_iso(from_epoch_seconds("created_utc")),
                "permalink": concat(lit(base_url), "permalink"),
                "edited": or_default("edited", 0) != 0,
                "image_count": size("image_urls"),
                "has_media": has_media,
                "media_type": first_match(media_types, "link"),
                "ingested_at": format_iso("fetched_at"),
                "arrived_at": col("fetched_at"),
            }
        )
    )


def to_raw_messages(
    records: DataFrame, kind: RecordKind, headers: Sequence[str] = ()
) -> DataFrame:
    """Serialise records as JSON messages keyed by id for the kind's raw topic, including all its fields even if null."""
    records = records.withColumn("content_type", lit(kind.content_type))
    payload = json_encode(
        struct(
            *conformed_columns(
                records, build_clean_schema(get_required_raw_fields(kind.fields))
            )
        )
    )
    return to_outgoing_messages(records, lit(kind.raw_topic), "id", payload, headers)
