"""Storage of downloaded forum post images in date-partitioned directories."""

from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    format_string,
    from_json,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from emberline.forum.lake import append_records, dataset_of
from emberline.forum.publishing import IMAGE_EXTENSIONS
from emberline.forum.records import POST, RecordKind
from emberline.functions.columns import first_match, or_default
from emberline.functions.text import contains_any
from emberline.functions.times import date_partition_path
from emberline.operators.joins import broadcast_if_small, salted_join
from emberline.operators.rows import dedup_by_key
from emberline.plans.lineage import checkpoint, materialise_as_parquet
from emberline.sources.blobs import write_files
from emberline.sources.lake import Dataset
from emberline.streaming.brokers import ARRIVAL_ORDER, MESSAGE_ID

# Fields added to the lake's post schema: the source message ID and image storage metadata.
_STORAGE_FIELDS = {
    "topic": StringType(),
    "partition_no": LongType(),
    "offset_no": LongType(),
    "image_paths": StringType(),
    "stored_count": IntegerType(),
    "stored_bytes": LongType(),
}
POSTS_WITH_IMAGES = Dataset(
    POST.dataset,
    StructType(
        [*dataset_of(POST).schema, *starmap(StructField, _STORAGE_FIELDS.items())]
    ),
)

# Maps file extensions to media types.
MEDIA_TYPES = {
    "jpg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "webp": "image/webp",
    "bmp": "image/bmp",
}
# Writing a file is much slower than joining a row, so use a low salting threshold for frequently referenced images.
_FILES_PER_SLICE = 5_000
# Maximum file name length on HDFS and common local file systems.
_MAX_NAME_BYTES = 255


def _extension() -> Column:
    from_type = first_match(
        {
            ext: col("content_type").contains(mime_type)
            for ext, mime_type in MEDIA_TYPES.items()
        }
    )
    from_url = regexp_extract(
        lower(substring_index("url", "?", 1)), rf"\.({'|'.join(IMAGE_EXTENSIONS)})\z", 1
    )
    return coalesce(from_type, nullif(from_url, lit("")), lit("jpg"))


def _file_name(post_id: Column) -> Column:
    """Build ``ID_INDEX.EXTENSION``, using the ID's SHA-256 if it contains a slash or NUL or the name is too long."""
    suffix = format_string("_%d.%s", "image_no", "extension")
    is_invalid = post_id.rlike(r"[/\x00]") | (
        octet_length(concat(post_id, suffix)) > _MAX_NAME_BYTES
    )
    return concat(when(is_invalid, sha2(post_id, 256)).otherwise(post_id), suffix)


def get_valid_downloads(responses: DataFrame) -> DataFrame:
    """Return each URL's latest response if it is a successful image download. Shuffles sizes only, not bodies."""
    metadata = responses.select(
        "url",
        "response_id",
        "fetched_at",
        "status",
        "content_type",
        length("body").alias("size"),
    )
    latest = dedup_by_key(metadata, ["url"], [desc("fetched_at"), desc("response_id")])
    is_image = (
        (col("status") == 200)
        & col("size").isNotNull()
        & contains_any("content_type", ["image", "octet-stream"])
    )
    return latest.filter(is_image).select(
        "url",
        col("response_id").alias("download_id"),
        "size",
        _extension().alias("extension"),
    )


def plan_files(posts: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per image with its target ``path``. Failed downloads are skipped, leaving gaps in ``image_no``."""
    image_refs = posts.select(
        *ARRIVAL_ORDER, "id", posexplode("image_urls").alias("image_no", "image_url")
    )
    matched = salted_join(
        image_refs, get_valid_downloads(responses), "image_url", "url"
    )
    path = concat_ws(
        "/",
        lit("images"),
        date_partition_path("arrived_at"),
        _file_name(or_default("id", "unknown")),
    )
    return matched.select(
        *ARRIVAL_ORDER, "image_no", "download_id", "size", path.alias("path")
    )


def store_images(posts: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Write the images of cleaned posts under ``root/images`` and return the posts with storage metadata.

    Adds the columns ``image_paths``, ``stored_count`` and ``stored_bytes``. When duplicate posts map to the
    same path, the image from the latest one is written.
    """
    posts = materialise_as_parquet(posts, "posts")
    files = checkpoint(plan_files(posts, responses))
    targets = dedup_by_key(
        files, ["path"], [desc(name) for name in ARRIVAL_ORDER]
    ).select("path", "download_id")
    response_ids = broadcast_if_small(
        files.select(col("download_id").alias("response_id")).distinct()
    )
    bodies = (
        responses.filter(col("status") == 200)
        .select("response_id", "body")
        .join(response_ids, "response_id", "semi")
    )
    contents = salted_join(
        targets, bodies, "download_id", "response_id", rows_per_slice=_FILES_PER_SLICE
    )
    write_files(contents, "path", "body", root)

    post_metadata = files.groupBy(*MESSAGE_ID).agg(
        sort_array(collect_list(struct("image_no", "path")))["path"].alias(
            "image_paths"
        ),
        count("*").cast("int").alias("stored_count"),
        F.sum("size").alias("stored_bytes"),
    )
    enriched_posts = posts.join(post_metadata, list(MESSAGE_ID), "left").fillna(
        0, ["stored_count", "stored_bytes"]
    )
    return enriched_posts.withColumn("image_paths", coalesce("image_paths", array()))


def append_with_images(
    records: DataFrame,
    kind: RecordKind,
    root: str,
    responses: DataFrame,
    image_root: str,
) -> None:
    """Append cleaned records to their dataset under ``root``. For posts, first write images under ``image_root``."""
    if kind is POST:
        posts = store_images(
            records.select(*ARRIVAL_ORDER, *POST.fields), responses, image_root
        )
        POSTS_WITH_IMAGES.append(posts, root, "arrived_at")
    else:
        append_records(records, kind, root)


def read_posts_with_images(spark: SparkSession, root: str) -> DataFrame:
    """Read posts that were ingested with images from the lake, parsing ``image_paths`` into an array."""
    return POSTS_WITH_IMAGES.read(spark, root).withColumn(
        "image_paths", from_json("image_paths", "array<string>")
    )
