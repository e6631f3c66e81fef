"""DuckDB reference SQL for the log queries, used by the tests to validate the Spark results."""

_WS = r"[ \t\n\v\f\r]"
_STRICT_PATTERN = rf"'^\d\d-\d\d{_WS}+(\d\d:\d\d):\d\d\.\d{{3}}{_WS}+(\d+){_WS}+\d+{_WS}+([IWDEV]){_WS}+([^:]+):'"

PARSE_STRICT = f"""
SELECT line_id, regexp_extract(line, {_STRICT_PATTERN}, 1) AS log_minute, log_minute[:2] AS log_hour,
       regexp_extract(line, {_STRICT_PATTERN}, 3) AS log_level, regexp_extract(line, {_STRICT_PATTERN}, 2) AS pid,
       regexp_replace(regexp_extract(line, {_STRICT_PATTERN}, 4), '^{_WS}+|{_WS}+$', '', 'g') AS tag
FROM device_logs WHERE regexp_matches(line, {_STRICT_PATTERN})
"""

ACTIVITY_REPORT = f"""
WITH parsed AS ({PARSE_STRICT}),
buckets AS (
    SELECT 'minute' AS grain, log_minute AS bucket FROM parsed
    UNION ALL SELECT 'hour', log_hour FROM parsed
    UNION ALL SELECT 'minute_level', log_minute || ' ' || log_level FROM parsed
    UNION ALL SELECT 'level', CASE log_level WHEN 'I' THEN 'INFO' WHEN 'W' THEN 'WARNING' WHEN 'D' THEN 'DEBUG'
                                             WHEN 'E' THEN 'ERROR' ELSE 'VERBOSE' END FROM parsed)
SELECT grain, bucket, count(*) AS line_count, 100 * count(*) / (SELECT count(*) FROM parsed) AS pct
FROM buckets GROUP BY 1, 2
"""

TOP_SOURCES = f"""
WITH parsed AS ({PARSE_STRICT})
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, source))::INT AS place, source,
       count(*) AS line_count
FROM (SELECT 'tag' AS kind, tag AS source FROM parsed UNION ALL SELECT 'pid', pid FROM parsed)
GROUP BY kind, source QUALIFY place <= 10
"""

OVERVIEW = f"""
SELECT (SELECT count(*) FROM device_logs) AS total_lines, count(*) AS parsed_lines,
       count(DISTINCT log_minute) AS minute_count, count(DISTINCT pid) AS pid_count, count(DISTINCT tag) AS tag_count,
       parsed_lines / nullif(minute_count, 0) AS lines_per_minute
FROM ({PARSE_STRICT})
"""

LENIENT_COUNTS = r"""
WITH found AS (
    SELECT regexp_extract(line, '\d{4}-\d\d-\d\d[T ](\d\d:\d\d)|\d\d-\d\d (\d\d:\d\d)|(\d\d:\d\d):\d\d',
                          ['iso', 'short', 'bare']) AS t,
           regexp_extract(line, '(?:^|[^\pL\pN_])([EWIDV])(?:[^\pL\pN_]|$)|\[(ERROR|WARN|WARNING|INFO|DEBUG|VERBOSE)\]',
                          ['letter', 'word'], 'i') AS l
    FROM device_logs),
parsed AS (SELECT nullif(concat(t.iso, t.short, t.bare), '') AS log_minute,
                  nullif(upper(concat(l.letter, l.word)), '') AS log_level FROM found),
buckets AS (
    SELECT 'minute' AS grain, coalesce(log_minute, 'UNKNOWN') AS bucket FROM parsed
    UNION ALL SELECT 'hour', coalesce(log_minute[:2] || ':00', 'UNKNOWN') FROM parsed
    UNION ALL SELECT 'level', coalesce(log_level, 'UNKNOWN') FROM parsed)
SELECT grain, bucket, count(*) AS line_count,
       (row_number() OVER (PARTITION BY grain ORDER BY count(*) DESC, bucket))::INT AS busy_rank
FROM buckets GROUP BY 1, 2
"""

RATE_STATS = f"""
SELECT grain, count(*) AS buckets, avg(line_count) AS mean_lines, min(line_count) AS min_lines,
       max(line_count) AS max_lines
FROM ({LENIENT_COUNTS}) WHERE grain <> 'level' GROUP BY 1
"""

DATED_COUNTS = rf"""
WITH split AS (SELECT regexp_split_to_array(regexp_replace(line, '^{_WS}+', ''), '{_WS}+') AS tokens FROM device_logs),
timed AS (
    SELECT '2023-' || tokens[1] || ' ' || tokens[2][:5] AS log_minute FROM split
    WHERE regexp_full_match(tokens[1], '\d\d-\d\d') AND try_cast('2023-' || tokens[1] AS DATE) IS NOT NULL
      AND regexp_matches(tokens[2], '^([01]\d|2[0-3]):[0-5]\d:'))
SELECT grain, bucket, count(*) AS line_count
FROM (SELECT 'minute' AS grain, log_minute AS bucket FROM timed
      UNION ALL SELECT 'hour', log_minute[:13] FROM timed
      UNION ALL SELECT 'level', tokens[5] FROM split WHERE tokens[5] IN ('D', 'E', 'F', 'I', 'V', 'W'))
GROUP BY 1, 2
"""

_MINUTE_LEVEL_PATTERN = (
    rf"'\d\d-\d\d{_WS}(\d\d:\d\d):\d\d\.\d+{_WS}+\d+{_WS}+\d+{_WS}+([VDIWE]){_WS}'"
)

TIME_LEVEL_COUNTS = rf"""
WITH found AS (
    SELECT regexp_extract(line, '\d\d-\d\d{_WS}(\d\d:\d\d)', 1) AS log_minute, 'ALL' AS log_level FROM device_logs
    UNION ALL SELECT regexp_extract(line, {_MINUTE_LEVEL_PATTERN}, 1), regexp_extract(line, {_MINUTE_LEVEL_PATTERN}, 2) FROM device_logs)
SELECT grain, bucket, log_level, count(*) AS line_count
FROM (SELECT 'minute' AS grain, log_minute AS bucket, log_level FROM found
      UNION ALL SELECT 'hour', log_minute[:2], log_level FROM found)
WHERE bucket <> '' GROUP BY ALL
"""
