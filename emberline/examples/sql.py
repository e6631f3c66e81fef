"""DuckDB reference SQL for the non-image examples. Tests compare the Spark output against these."""

BATCH_INFERENCE = """
WITH logits AS (
    SELECT vec_id, c, list_sum([x::DOUBLE * ((7 * c + 3 * (i - 1)) % 11 - 5) / 10 FOR x, i IN embedding]) AS logit
    FROM (SELECT *, unnest(range(10)) AS c FROM embeddings)
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
ranked AS (
    SELECT vec_id, list(c ORDER BY logit DESC, c)[:5] AS classes, 1 / sum(exp(logit - top)) AS confidence
    FROM (SELECT *, max(logit) OVER (PARTITION BY vec_id) AS top FROM logits) GROUP BY 1)
SELECT vec_id, coalesce(classes[1], -1)::INT AS best_class, coalesce(confidence, 0) AS confidence,
       array_to_string(classes, ',') AS top_classes
FROM embeddings LEFT JOIN ranked USING (vec_id)
"""
