"""DuckDB reference SQL for the rate queries with exact results, used in tests to validate the Spark output."""

_SHORTENED = """
SELECT country, try_cast(COLUMNS(* EXCLUDE country)::VARCHAR AS DECIMAL(24, 8))
FROM area_rates AS raw(country, rate, male, female, rate_2020, male_2020, female_2020,
                       rate_2019, male_2019, female_2019)
"""

_AREAS = f"""
SELECT DISTINCT *, CASE WHEN rate < 5 THEN 'Faible' WHEN rate < 10 THEN 'Modéré' WHEN rate < 20 THEN 'Élevé'
                        ELSE 'Très élevé' END AS risk_level
FROM ({_SHORTENED}) WHERE rate + male + female IS NOT NULL
"""

# DuckDB uses floating-point division. Cast to 12 decimal places to remove its error before rounding to two.
CLEAN_ENRICH = f"""
SELECT country, COLUMNS(['rate', 'male', 'female', 'rate_2020', 'rate_2019'])::DOUBLE,
       round(a.male - a.female, 2)::DOUBLE AS gender_gap,
       round((a.male / nullif(a.female, 0))::DECIMAL(30, 12), 2)::DOUBLE AS gender_ratio,
       round(a.rate - a.rate_2019, 2)::DOUBLE AS rate_change, risk_level,
       CASE WHEN a.rate > a.rate_2019 THEN 'Hausse' ELSE 'Baisse' END AS trend
FROM ({_AREAS}) AS a
"""

NULL_PROFILE = f"""
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ({_SHORTENED})) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

LEVEL_SUMMARY = f"""
SELECT risk_level, count(*) AS areas, round(avg(rate)::DECIMAL(30, 12), 2)::DOUBLE AS mean_rate,
       round(min(rate), 2)::DOUBLE AS min_rate, round(max(rate), 2)::DOUBLE AS max_rate,
       round(avg(male - female)::DECIMAL(30, 12), 2)::DOUBLE AS mean_gap
FROM ({_AREAS}) GROUP BY 1
"""

RANKINGS = f"""
WITH areas AS ({CLEAN_ENRICH}),
entries AS (
    SELECT 'highest' AS board, country, round(rate, 2) AS metric, -1 AS direction, 15 AS places FROM areas
    UNION ALL SELECT 'lowest', country, round(rate, 2), 1, 10 FROM areas
    UNION ALL SELECT 'gap', country, gender_gap, -1, 10 FROM areas
    UNION ALL SELECT 'rise', country, rate_change, -1, 10 FROM areas
    UNION ALL SELECT 'fall', country, rate_change, 1, 10 FROM areas)
SELECT board, (row_number() OVER (PARTITION BY board ORDER BY direction * metric, country))::INT AS place,
       country, metric
FROM entries WHERE metric IS NOT NULL QUALIFY place <= places
"""

DISTRIBUTION = " UNION ALL ".join(
    f"""SELECT '{name}' AS measure, count(*) AS areas, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value,
               stddev_samp(x) AS stddev_sample, stddev_pop(x) AS stddev_population, median(x) AS median_value,
               nullif(corr(x, male), 'NaN'::DOUBLE) AS corr_with_male
        FROM (SELECT ({value})::DOUBLE AS x, male FROM ({_AREAS}))"""
    for name, value in {
        "rate": "rate",
        "male": "male",
        "female": "female",
        "gap": "male - female",
    }.items()
)

HISTOGRAM = f"""
SELECT bin_no, low + bin_no * span / 25 AS bin_start, low + (bin_no + 1) * span / 25 AS bin_end, count(*) AS areas
FROM (SELECT min(rate) OVER () AS low, max(rate) OVER () - low AS span,
             least(coalesce(floor((rate - low) * 25 / nullif(span, 0)), 0), 24)::INT AS bin_no
      FROM ({CLEAN_ENRICH}))
GROUP BY ALL
"""
