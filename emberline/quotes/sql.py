"""DuckDB reference SQL for the quote stream queries. The tests compare the Spark results against it."""

from emberline.quotes.insights import NEGATIVE_WORDS, POSITIVE_WORDS
from emberline.streaming.sql import DECODED_MESSAGES

STREAM_ARCHIVE = f"""
SELECT j ->> '$.source' AS source, j ->> '$.title' AS title, j ->> '$.summary' AS summary, j ->> '$.url' AS url,
       j ->> '$.timestamp' AS sent_at
FROM ({DECODED_MESSAGES}) WHERE topic = 'quotes' AND j IS NOT NULL
"""

STREAM_SENTIMENT = f"""
SELECT * EXCLUDE balance,
       CASE sign(balance) WHEN 1 THEN 'Positive' WHEN -1 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM (SELECT partition_no, offset_no, arrived_at,
             coalesce(replace(replace(j ->> '$.title', 'Citation de ', ''), 'Quote by ', ''), 'Unknown') AS author,
             coalesce(j ->> '$.summary', '') AS quote_text,
             len([w FOR w IN {list(POSITIVE_WORDS)} IF contains(lower(quote_text), w)])
             - len([w FOR w IN {list(NEGATIVE_WORDS)} IF contains(lower(quote_text), w)]) AS balance
      FROM (SELECT *, try_cast(decode(payload, 'ignore') AS JSON) AS j FROM broker_messages WHERE topic = 'quotes')
      WHERE json_type(j) = 'OBJECT' AND coalesce(json_type(j, '$.title'), 'VARCHAR') = 'VARCHAR'
        AND coalesce(json_type(j, '$.summary'), 'VARCHAR') = 'VARCHAR')
"""

_NEWEST = f"""
SELECT (row_number() OVER (ORDER BY arrived_at DESC, partition_no DESC, offset_no DESC))::INT AS recency_rank, *
FROM ({STREAM_SENTIMENT}) QUALIFY recency_rank <= 200
"""

RECENT_WINDOW = f"""
SELECT * EXCLUDE quote_text, replace(replace(quote_text, '"', ''''), ',', ';') AS export_text,
       recency_rank <= 50 AS in_feed
FROM ({_NEWEST})
"""

RECENT_INSIGHTS = f"""
WITH matches AS (
    SELECT * FROM (VALUES (''), ('life'), ('fear')) AS keywords(keyword)
    LEFT JOIN ({_NEWEST}) ON contains(lower(quote_text), keyword) OR contains(lower(author), keyword)),
authors AS (
    SELECT keyword, array_to_string(list(author || '=' || n ORDER BY n DESC, author)[:5], '|') AS listed
    FROM (SELECT keyword, author, count(*) AS n FROM matches GROUP BY ALL) GROUP BY 1)
SELECT keyword, count(author) AS total, count(*) FILTER (sentiment = 'Positive') AS positive,
       count(*) FILTER (sentiment = 'Negative') AS negative, count(*) FILTER (sentiment = 'Neutral') AS neutral,
       coalesce((200 * positive + total) // nullif(2 * total, 0), 0)::INT AS positive_pct,
       coalesce((200 * negative + total) // nullif(2 * total, 0), 0)::INT AS negative_pct,
       100 - positive_pct - negative_pct AS neutral_pct, coalesce(any_value(listed), '') AS top_authors,
       coalesce(array_to_string(list(recency_rank ORDER BY recency_rank)[:15], ','), '') AS newest_ranks
FROM matches JOIN authors USING (keyword) GROUP BY keyword
"""
