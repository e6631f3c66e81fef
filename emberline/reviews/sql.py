"""DuckDB reference SQL for the review queries with exact results, used in tests to validate the Spark output."""

CLEAN = r"""
SELECT review_id, product_id, user_id, summary, score::INT AS score,
       DATE '1970-01-01' + (review_time::BIGINT // 86400)::INT AS review_date,
       regexp_replace(trim(regexp_replace(text, '<[^>\n\r\x{85}\x{2028}\x{2029}]*>', '', 'g'), ' '),
                      '[^a-zA-Z0-9\s\v.,!?'']', '', 'g') AS clean_text,
       length(clean_text)::INT AS text_length
FROM (SELECT * FROM food_reviews
      WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND text IS NOT NULL
        AND score IN ('1', '2', '3', '4', '5') AND regexp_full_match(review_time, '\d{1,11}')
      QUALIFY review_id = min(review_id) OVER (PARTITION BY user_id, product_id, review_time, text))
WHERE text_length >= 10
"""

TOP_PRODUCTS = f"""
SELECT (row_number() OVER (ORDER BY mean_score DESC, review_count DESC, product_id))::INT AS place, *,
       (((20000 * positives + review_count) // (2 * review_count)) * 0.01)::DECIMAL(5, 2) AS positive_pct
FROM (SELECT product_id, count(*) AS review_count, avg(score) AS mean_score,
             count(*) FILTER (score >= 4) AS positives, count(*) FILTER (score <= 2) AS negatives
      FROM ({CLEAN}) GROUP BY 1 HAVING count(*) >= 25)
QUALIFY place <= 15
"""

TOP_AUTHORS = f"""
SELECT (row_number() OVER (ORDER BY review_count DESC, user_id))::INT AS place, *,
       100 * products / review_count AS diversity_pct
FROM (SELECT user_id, count(*) AS review_count, avg(score) AS mean_score, count(DISTINCT product_id) AS products
      FROM ({CLEAN}) GROUP BY 1 HAVING count(*) >= 15)
QUALIFY place <= 10
"""

MONTHLY_TREND = f"""
SELECT *, review_month = min(review_month) OVER () AS is_first, review_month = max(review_month) OVER () AS is_last,
       row_number() OVER (ORDER BY review_count DESC, review_month) = 1 AS is_peak
FROM (SELECT strftime(review_date, '%Y-%m') AS review_month, count(*) AS review_count, avg(score) AS mean_score
      FROM ({CLEAN}) GROUP BY 1)
"""

WHOLE_TEXT_POLARITY = rf"""
WITH reviews AS ({CLEAN}),
words AS (SELECT review_id, unnest(regexp_extract_all(lower(clean_text), '[a-z]+')) AS word FROM reviews
          WHERE length(regexp_replace(clean_text, '^[\s\v]+|[\s\v]+$', '', 'g')) >= 15),
means AS (SELECT review_id, avg(polarity) AS mean FROM words JOIN word_lexicon USING (word) GROUP BY 1)
SELECT review_id, score, coalesce(mean, 0) AS polarity,
       (score = 1 AND polarity > 0.3) OR (score = 5 AND polarity < -0.2) AS mismatch
FROM reviews LEFT JOIN means USING (review_id)
"""

WHOLE_TEXT_ALIGNMENT = f"""
WITH scored AS ({WHOLE_TEXT_POLARITY})
SELECT score, count(*) AS review_count, avg(polarity) AS mean_polarity,
       (SELECT nullif(corr(score, polarity), 'NaN'::DOUBLE) FROM scored) AS correlation
FROM scored GROUP BY 1
"""

_WITH_SUSPICION_REASON = f"""
SELECT *, concat_ws('|',
    CASE WHEN text_length < 25 AND score IN (1, 5) THEN 'TEXTE_TROP_COURT' END,
    CASE WHEN list_bool_or([contains(clean_text, repeat(c, 16)) FOR c IN list_distinct(string_split(clean_text, ''))
                            IF c NOT IN (chr(10), chr(13))]) THEN 'CARACTERES_REPETES' END) AS reason
FROM ({CLEAN})
"""

FLAG_SUSPICIOUS = f"""
SELECT review_id, product_id, user_id, score, reason, count(*) OVER (PARTITION BY reason) AS reason_count,
       100 * reason_count / count(*) OVER () AS reason_pct
FROM ({_WITH_SUSPICION_REASON}) QUALIFY reason <> ''
"""

SUSPICION_REASONS = (
    f"SELECT DISTINCT reason, reason_count, reason_pct FROM ({FLAG_SUSPICIOUS})"
)

WHOLE_TEXT_REPORT = f"""
SELECT count(*) AS review_count, count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users,
       avg(score) AS mean_score, min(review_date) AS first_date, max(review_date) AS last_date,
       count(*) FILTER (reason <> '') AS suspicious,
       (SELECT round(any_value(correlation), 3) FROM ({WHOLE_TEXT_ALIGNMENT})) AS correlation
FROM ({_WITH_SUSPICION_REASON})
"""
