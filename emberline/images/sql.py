"""DuckDB reference SQL for queries that need no image decoding. Tests compare the Spark results against these."""

from emberline.forum.sql import FORUM_MESSAGES
from emberline.images.labelling import CATEGORY_KEYWORDS

_CATEGORY_BRANCHES = "\n".join(
    f"WHEN list_bool_or([contains(lower(label), w) FOR w IN {words}]) THEN '{name}'"
    for name, words in CATEGORY_KEYWORDS.items()
)

CATEGORIZE = f"""
SELECT response_id, CASE {_CATEGORY_BRANCHES} ELSE 'other' END AS category FROM image_responses WHERE label IS NOT NULL
"""

STORE = rf"""
WITH posts AS (SELECT *, coalesce(id, 'unknown') AS post_id FROM ({FORUM_MESSAGES}) WHERE kind = 'post'),
wanted AS (SELECT topic, partition_no, offset_no, unnest(urls) AS url, generate_subscripts(urls, 1) - 1 AS image_no
           FROM (SELECT *, j ->> '$.image_urls[*]' AS urls FROM posts)),
downloads AS (
    SELECT url, octet_length(body) AS size,
           CASE WHEN contains(content_type, 'image/jpeg') THEN '.jpg'
                WHEN contains(content_type, 'image/png') THEN '.png'
                WHEN contains(content_type, 'image/gif') THEN '.gif'
                WHEN contains(content_type, 'image/webp') THEN '.webp'
                WHEN contains(content_type, 'image/bmp') THEN '.bmp'
                ELSE coalesce(nullif(regexp_extract(lower(split_part(url, '?', 1)), '\.(jpe?g|png|gif|webp|bmp)$'), ''),
                              '.jpg') END AS extension
    FROM image_responses
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
        AND status = 200 AND body IS NOT NULL AND regexp_matches(content_type, 'image|octet-stream'))
SELECT topic, partition_no, offset_no, post_id,
       coalesce(string_agg(strftime(arrived_at, 'images/year=%Y/month=%m/day=%d/')
                           || post_id || '_' || image_no || extension, ' ' ORDER BY image_no), '') AS image_paths,
       count(size)::INT AS stored_count, coalesce(sum(size), 0)::BIGINT AS stored_bytes
FROM posts LEFT JOIN (wanted JOIN downloads USING (url)) USING (topic, partition_no, offset_no)
GROUP BY ALL
"""
