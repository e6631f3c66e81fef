"""DuckDB reference SQL for the tree query, used by the tests to validate the Spark result."""

MEAN_HEIGHT = r"""
WITH split AS (SELECT string_split(rtrim(line, ';'), ';') AS fields FROM tree_lines),
parsed AS (
    SELECT coalesce(fields[3], 'Autres') AS genus,
           regexp_extract(fields[7], '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS digits,
           try_cast(digits AS DOUBLE) AS x, CASE WHEN isfinite(x) THEN x END AS height
    FROM split)
SELECT genus, count(*) AS trees, avg(coalesce(height, 0)) AS mean_height, avg(height) AS mean_known_height
FROM parsed GROUP BY 1
"""
