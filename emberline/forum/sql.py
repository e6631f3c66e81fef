"""DuckDB reference SQL for the forum queries, except those that need HTML entity decoding, which DuckDB lacks.

The tests compare the Spark results against these queries.
"""

from emberline.streaming.sql import (
    DECODED_MESSAGES,
    fraction_field,
    integer_field,
    text_field,
)

FORUM_MESSAGES = f"""
SELECT *, {text_field("content_type")} AS kind, {text_field("id")} AS id
FROM ({DECODED_MESSAGES}) WHERE topic IN ('posts', 'comments', 'updates')
"""

PUBLISH_POSTS = r"""
WITH found AS (
    SELECT *, CASE WHEN regexp_matches(url, '(?i)\.(jpg|jpeg|png|gif|webp|bmp)$')
                     OR regexp_matches(url, '(img\.forum|i\.pics|preview\.forum)\.example')
                   THEN [url] ELSE [] END
              || coalesce([replace(coalesce(nullif(g.u, ''), g.gif), '&amp;', '&') FOR g IN gallery
                           IF is_gallery AND g.status = 'valid' AND coalesce(nullif(g.u, ''), g.gif) <> ''], []) AS own,
           CASE WHEN len(own) > 0 THEN own
                ELSE coalesce([replace(p, '&amp;', '&') FOR p IN preview_urls IF p <> ''], []) END AS listed
    FROM post_fetches WHERE fetch_kind = 'listing' AND status = 200),
posts AS (SELECT *, [u FOR u, i IN listed IF list_position(listed, u) = i] AS urls FROM found)
SELECT fetch_id, post_id AS msg_key, coalesce(nullif(author, ''), '[deleted]') AS author,
       strftime(make_timestamp(created_utc * 1000000), '%Y-%m-%dT%H:%M:%S+00:00') AS created_utc,
       'https://forum.example' || permalink AS permalink, coalesce(edited, 0) <> 0 AS edited,
       coalesce(array_to_string(urls, ' '), '') AS image_urls, len(urls)::INT AS image_count,
       CASE WHEN is_gallery THEN 'gallery' WHEN is_video THEN 'video' WHEN len(urls) > 0 THEN 'image'
            WHEN is_self THEN 'text' ELSE 'link' END AS media_type
FROM posts
"""

CLEAN_ROUTE = f"""
SELECT topic, partition_no, offset_no,
       CASE kind WHEN 'post' THEN 'posts.processed' WHEN 'comment' THEN 'comments.processed'
                 WHEN 'post_update' THEN 'updates.processed' ELSE 'rejected' END AS route,
       CASE WHEN j IS NULL THEN 'undecodable' WHEN route = 'rejected' THEN 'unknown_kind' END AS reject_reason,
       CASE WHEN route <> 'rejected' THEN coalesce(id, '') END AS out_key
FROM ({FORUM_MESSAGES})
"""

STREAM_COUNTERS = f"""
SELECT topic, count(out_key) AS processed, count(reject_reason) AS errors FROM ({CLEAN_ROUTE}) GROUP BY 1
"""

STREAM_TO_LAKE = f"""
SELECT kind || 's' AS dataset, strftime(arrived_at, 'year=%Y/month=%m/day=%d') AS folder, count(*) AS row_count,
       count(DISTINCT nullif(id, '')) AS id_count,
       sum(if(kind = 'post_update', {integer_field("updated_score")}, {integer_field("score")}))::BIGINT AS score_sum
FROM ({FORUM_MESSAGES}) WHERE kind IN ('post', 'comment', 'post_update') GROUP BY ALL
"""

UPDATES_CLEAN = f"""
SELECT topic, partition_no, offset_no, id, {integer_field("original_score")} AS original_score,
       {integer_field("updated_score")} AS updated_score, {integer_field("score_growth")} AS score_growth,
       {integer_field("original_num_comments")} AS original_num_comments,
       {integer_field("updated_num_comments")} AS updated_num_comments,
       {fraction_field("original_upvote_ratio")} AS original_upvote_ratio,
       {fraction_field("updated_upvote_ratio")} AS updated_upvote_ratio
FROM ({FORUM_MESSAGES}) WHERE kind = 'post_update'
"""

DEDUPLICATED_POSTS = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS copies FROM ({FORUM_MESSAGES}) WHERE topic = 'posts' AND id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, partition_no, offset_no) = 1
"""

REPLAY_UNIQUE_POSTS = f"""
SELECT id, partition_no, offset_no, arrived_at, {text_field("title")} AS title, {text_field("community")} AS community,
       {integer_field("score")} AS score, copies
FROM ({DEDUPLICATED_POSTS})
"""

METRIC_UPDATES = f"""
SELECT fetch_id, post_id, {integer_field("score")} AS original_score,
       {integer_field("num_comments")} AS original_num_comments,
       {fraction_field("upvote_ratio")} AS original_upvote_ratio, score AS updated_score,
       num_comments AS updated_num_comments, upvote_ratio AS updated_upvote_ratio,
       score - original_score AS score_growth, fetched_at AS updated_at
FROM post_fetches JOIN ({DEDUPLICATED_POSTS}) ON post_id = id WHERE fetch_kind = 'thread' AND status = 200
"""

BACKFILL_TOTALS = f"""
SELECT 1::BIGINT AS runs, count(*) AS posts, coalesce(sum(list_count(comments)), 0)::BIGINT AS comments
FROM (SELECT comments FROM post_fetches JOIN ({DEDUPLICATED_POSTS}) ON post_id = id
      WHERE fetch_kind = 'thread' AND status = 200
      QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at, fetch_id) = 1)
"""

POSTS_WITH_UPDATES = f"""
SELECT p.id, {integer_field("score")} AS score, {integer_field("num_comments")} AS num_comments,
       updated_score, updated_num_comments, updated_upvote_ratio, score_growth
FROM ({FORUM_MESSAGES}) AS p LEFT JOIN ({UPDATES_CLEAN}) AS u ON nullif(p.id, '') = u.id WHERE kind = 'post'
"""

POSTS_WITH_LATEST_UPDATE = f"""
WITH latest AS (
    SELECT u.* FROM ({UPDATES_CLEAN}) AS u JOIN ({FORUM_MESSAGES}) USING (topic, partition_no, offset_no)
    QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY try_cast({text_field("updated_at")} AS TIMESTAMPTZ) DESC,
                               arrived_at DESC, topic DESC, partition_no DESC, offset_no DESC) = 1)
SELECT p.id, {integer_field("score")} AS score, {integer_field("num_comments")} AS num_comments,
       updated_score, updated_num_comments, updated_upvote_ratio, score_growth
FROM ({FORUM_MESSAGES}) AS p LEFT JOIN latest ON nullif(p.id, '') = latest.id WHERE kind = 'post'
"""

LAKE_THREADS = f"""
WITH records AS (
    SELECT kind, id, coalesce(nullif(nullif({text_field("author")}, ''), 'None'), '[deleted]') AS author,
           {integer_field("score")} AS score, {text_field("post_id")} AS post_id
    FROM ({FORUM_MESSAGES}))
SELECT c.id AS id_comment, c.author AS author_comment, c.score AS score_comment, c.post_id,
       p.id AS id_post, p.author AS author_post, p.score AS score_post
FROM records AS c JOIN records AS p ON c.post_id = p.id WHERE c.kind = 'comment' AND p.kind = 'post' AND p.id <> ''
"""
