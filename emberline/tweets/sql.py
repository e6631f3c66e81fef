"""DuckDB reference SQL for the tweet queries with exact results. Tests compare the Spark output against these."""

from emberline.tweets.cleaning import FULL_STOP_WORDS

_WHITESPACE_CHARS = r"\s\v\x{85}\pZ"
_LABELLED_TWEETS = (
    "SELECT * FROM tweets WHERE sentiment IN ('positive', 'negative', 'neutral')"
)

PREPROCESS = rf"""
SELECT tweet_id, text_clean, sentiment
FROM (SELECT *, regexp_replace(lower(text), 'http[^{_WHITESPACE_CHARS}]+|www[^{_WHITESPACE_CHARS}]+', '', 'g') AS no_links,
             regexp_replace(regexp_replace(no_links, '@[\pL\pN_]+', '', 'g'), '#[\pL\pN_]+', '', 'g') AS no_tags,
             regexp_split_to_array(regexp_replace(no_tags, '[^a-z{_WHITESPACE_CHARS}]', '', 'g'), '[{_WHITESPACE_CHARS}]+') AS words,
             array_to_string([w FOR w IN words IF length(w) >= 3 AND w NOT IN {tuple(FULL_STOP_WORDS)}],
                             ' ') AS text_clean
      FROM tweets)
WHERE text_clean <> ''
"""

TFIDF_NGRAMS = f"""
WITH texts AS (SELECT tweet_id, string_split(text_clean, ' ') AS words FROM ({PREPROCESS})),
counts AS (SELECT tweet_id, term, count(*)::INT AS term_count
           FROM (SELECT tweet_id,
                        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
                 FROM texts)
           GROUP BY ALL),
vocabulary AS (SELECT term, 1 + ln((1 + (SELECT count(*) FROM texts)) / (1 + count(*))) AS idf
               FROM counts GROUP BY 1 ORDER BY sum(term_count) DESC, term LIMIT 10000)
SELECT tweet_id, term, term_count,
       term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY tweet_id)) AS weight
FROM counts JOIN vocabulary USING (term)
"""

KEYWORD_KPIS = f"""
SELECT *, (sum(tweet_count) OVER (PARTITION BY keyword))::BIGINT AS total,
       coalesce(100 * tweet_count / nullif(total, 0), 0) AS pct
FROM (SELECT keyword, cells.sentiment,
             count(tweet_id) FILTER (keyword = '' OR regexp_matches(text, keyword, 'i')) AS tweet_count
      FROM (SELECT keyword, unnest(['positive', 'negative', 'neutral']) AS sentiment
            FROM (VALUES (''), ('price'), ('good|bad')) AS keywords(keyword)) AS cells
      LEFT JOIN tweets ON tweets.sentiment = cells.sentiment
      GROUP BY ALL)
"""

HOURLY_TIMELINE = f"""
SELECT date_trunc('hour', posted_at) AS hour_start, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative, count(*) FILTER (sentiment = 'neutral') AS neutral
FROM ({_LABELLED_TWEETS}) WHERE posted_at IS NOT NULL GROUP BY 1
"""

LENGTH_HISTOGRAM = f"""
WITH lengths AS (
    SELECT 'characters' AS measure, 20 AS bins, sentiment, length(text) AS x FROM ({_LABELLED_TWEETS})
    UNION ALL SELECT 'words', 15, sentiment, len(regexp_extract_all(text, '[^{_WHITESPACE_CHARS}]+')) FROM ({_LABELLED_TWEETS})),
binned AS (
    SELECT *, min(x) OVER w AS low, max(x) OVER w - low AS span,
           CASE WHEN span = 0 THEN 0 ELSE least((x - low) * bins // span, bins - 1) END::INT AS bin_no
    FROM lengths WHERE x IS NOT NULL WINDOW w AS (PARTITION BY measure, sentiment))
SELECT measure, sentiment, bin_no, low + bin_no * span / bins AS bin_start,
       low + (bin_no + 1) * span / bins AS bin_end, count(*) AS tweet_count
FROM binned GROUP BY ALL
"""
