"""DuckDB reference implementations of the corpus queries, used by the tests to compute expected results."""

CONTAMINATION = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), words AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE kind = 'item' AND len(words) > 0
), shingles AS (
    SELECT DISTINCT kind, id,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM words, widths WHERE kind = 'document' OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles FROM shingles WHERE kind = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE kind = 'document'
GROUP BY id, item_id, item_shingles HAVING containment >= 0.8
"""
