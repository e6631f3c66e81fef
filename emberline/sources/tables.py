"""Input tables for the jobs. Each is stored in the data directory as ``NAME.parquet``, a file or a directory."""

from pyspark.sql import DataFrame, SparkSession

RATE_YEARS = (2021, 2020, 2019)

# Explicit schemas avoid a schema inference job per query and are required for streaming. Timestamps are UTC.
SCHEMAS = {
    "shop_events": (
        "event_time timestamp_ntz, event_type string, product_id bigint, category_id bigint, category_code string, "
        "brand string, price double, user_id bigint, user_session string"
    ),
    "device_logs": "line_id bigint, log_file string, line string",
    "food_reviews": (
        "review_id bigint, product_id string, user_id string, score string, review_time string, summary string, "
        "text string"
    ),
    "word_lexicon": "word string, polarity double, subjectivity double",
    "city_lines": "line_id bigint, line string",
    "area_rates": "country string, "
    + ", ".join(
        f"{sex}_per100k_{year} double"
        for year in RATE_YEARS
        for sex in ("both", "male", "female")
    ),
    "tree_lines": "line_id bigint, line string",
    "tweets": "tweet_id bigint, text string, sentiment string, emotion string, posted_at timestamp_ntz",
    "quote_pages": "page_id bigint, url string, fetched_at timestamp_ntz, status int, html string",
    "broker_messages": (
        "topic string, partition_no bigint, offset_no bigint, arrived_at timestamp_ntz, msg_key string, payload binary"
    ),
    "post_fetches": (
        "fetch_id bigint, fetch_kind string, fetched_at timestamp_ntz, status int, post_id string, score bigint, "
        "num_comments bigint, upvote_ratio double, title string, selftext string, author string, community string, "
        "community_id string, url string, permalink string, domain string, link_flair_text string, "
        "author_flair_text string, distinguished string, created_utc bigint, edited bigint, "
        "total_awards_received bigint, gilded bigint, is_self boolean, is_video boolean, is_gallery boolean, "
        "over_18 boolean, spoiler boolean, stickied boolean, locked boolean, archived boolean, "
        "gallery array<struct<media_id string, status string, u string, gif string>>, preview_urls array<string>, "
        "comments array<struct<id string, parent_id string, depth bigint, body string, author string, score bigint, "
        "created_utc bigint, is_submitter boolean, stickied boolean, edited boolean, controversiality bigint, "
        "total_awards_received bigint, gilded bigint, distinguished string, author_flair_text string>>"
    ),
    "image_responses": (
        "response_id bigint, url string, fetched_at timestamp_ntz, status int, content_type string, body binary, "
        "label string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
