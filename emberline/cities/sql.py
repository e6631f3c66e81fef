"""DuckDB reference SQL for the city queries with exact results. Tests compare the Spark output against these."""

_CLASSIFIED_LINES = r"""
SELECT line_id, string_split(line, ',') AS fields,
       try_cast(regexp_extract(fields[5], '^ *\+?(\d+) *$', 1) AS BIGINT) AS population,
       nullif(regexp_extract(fields[6], '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '') AS lat,
       nullif(regexp_extract(fields[7], '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1), '') AS lon,
       CASE WHEN len(fields) < 7 THEN 'short' WHEN fields[1] IN ('Country', 'country') THEN 'header'
            WHEN population BETWEEN 1 AND 2147483647 THEN 'valid' ELSE 'bad_population' END AS verdict
FROM city_lines
"""

_VALID_CITIES = f"""
SELECT line_id, fields[1] AS country, fields[2] AS city, fields[3] AS accent_city, fields[4] AS region, population,
       lat::DOUBLE AS latitude, lon::DOUBLE AS longitude, lat, lon
FROM ({_CLASSIFIED_LINES}) WHERE verdict = 'valid'
"""

VALIDATE = f"""
SELECT * EXCLUDE (lat, lon) FROM (SELECT line_id, verdict FROM ({_CLASSIFIED_LINES})) LEFT JOIN ({_VALID_CITIES}) USING (line_id)
"""

VERDICT_COUNTS = f"""
SELECT verdict, count(*) AS lines, 100 * count(*) / sum(count(*)) OVER () AS pct FROM ({_CLASSIFIED_LINES}) GROUP BY 1
"""

GEO_DEDUP = f"""
SELECT line_id, country, accent_city, population, latitude, longitude FROM ({_VALID_CITIES})
QUALIFY lat IS NULL OR lon IS NULL
     OR row_number() OVER (PARTITION BY round(lat::DECIMAL(38, 20), 1), round(lon::DECIMAL(38, 20), 1)
                           ORDER BY population DESC, line_id) = 1
"""

DENSE_IDS = f"SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS city_id, accent_city FROM ({GEO_DEDUP})"

_STAGES = f"""
SELECT 'valid' AS stage, 10 AS listed, line_id, population FROM ({_VALID_CITIES})
UNION ALL SELECT 'deduplicated', 20, line_id, population FROM ({GEO_DEDUP})
"""

POPULATION_REPORT = f"""
SELECT stage, count(*) AS cities, min(population) AS min_population, max(population) AS max_population,
       sum(population)::BIGINT AS total_population, avg(population) AS mean_population,
       stddev_pop(population) AS stddev_population,
       array_to_string(list(line_id ORDER BY population DESC, line_id)[:listed], ',') AS largest
FROM ({_STAGES}) GROUP BY stage, listed
"""

SIZE_HISTOGRAM = f"""
SELECT (length(population::VARCHAR) - 1)::INT AS size_class, count(*) FILTER (stage = 'valid') AS valid_cities,
       count(*) FILTER (stage = 'deduplicated') AS kept_cities
FROM ({_STAGES}) GROUP BY 1
"""
