WITH temps AS (
  WITH f AS (
    SELECT line_id, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw_lines WHERE file = 'temperature-readings.csv'
  )
  SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS date,
         lpad(split_part(f[3], ':', 1), 2, '0') || ':' || split_part(f[3], ':', 2) || ':' || split_part(f[3], ':', 3) AS time,
         CAST(f[4] AS DOUBLE) AS value, CASE WHEN f[5] = '' THEN NULL ELSE f[5] END AS quality
  FROM f
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(f[3], '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[5], '[A-Za-z]?')
), rain AS (
  WITH f AS (
    SELECT line_id, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw_lines WHERE file = 'precipitation-readings.csv'
  )
  SELECT line_id, f[1] AS station, CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) AS date,
         lpad(split_part(f[3], ':', 1), 2, '0') || ':' || split_part(f[3], ':', 2) || ':' || split_part(f[3], ':', 3) AS time,
         CAST(f[4] AS DOUBLE) AS value, CASE WHEN f[5] = '' THEN NULL ELSE f[5] END AS quality
  FROM f
  WHERE len(f) = 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(f[2], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(f[3], '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(f[4], '[0-9]+(\.[0-9]+)?')
    AND regexp_full_match(f[5], '[A-Za-z]?')
), chosen AS (SELECT *, year(date) AS y, month(date) AS m FROM temps WHERE year(date) BETWEEN 1980 AND 2009),
days AS (SELECT station, date, y, m, (min(value) + max(value)) / 2 AS midrange FROM chosen GROUP BY ALL),
rain_days AS (SELECT station, date, CAST(sum(CAST(value AS DECIMAL(18, 9))) AS DOUBLE) AS total FROM rain GROUP BY ALL),
listed AS (SELECT DISTINCT regexp_replace(station, '^\s+|\s+$', '', 'g') AS station FROM region_stations WHERE region = 'Hällbo'),
rain_months AS (
  SELECT year(date) AS y, month(date) AS m, station, sum(total) AS total FROM rain_days
  WHERE year(date) BETWEEN 1980 AND 2009 AND station IN (SELECT station FROM listed) GROUP BY ALL
), answers AS (
  SELECT DISTINCT 'max' AS answer, y AS year, NULL::INTEGER AS month, station, value, NULL::DOUBLE AS rain
  FROM chosen QUALIFY rank() OVER (PARTITION BY y ORDER BY value DESC) = 1
  UNION ALL
  SELECT DISTINCT 'min', y, NULL, station, value, NULL FROM chosen QUALIFY rank() OVER (PARTITION BY y ORDER BY value) = 1
  UNION ALL
  SELECT 'readings', y, m, NULL, count(*), NULL FROM chosen WHERE value > 15 GROUP BY y, m
  UNION ALL
  SELECT 'stations', y, m, NULL, count(DISTINCT station), NULL FROM chosen WHERE value > 15 GROUP BY y, m
  UNION ALL
  SELECT 'mean', y, m, station, avg(midrange), NULL FROM days GROUP BY y, m, station
  UNION ALL
  SELECT 'screen', NULL, NULL, station, t.most, r.most
  FROM (SELECT station, max(value) AS most FROM temps GROUP BY station) t JOIN (SELECT station, max(total) AS most FROM rain_days GROUP BY station) r USING (station)
  WHERE t.most BETWEEN 20 AND 30 AND r.most BETWEEN 1.05 AND 20.05
  UNION ALL
  SELECT 'region', y, m, NULL, avg(total), NULL FROM rain_months GROUP BY y, m
)
SELECT answer, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, station, CAST(value AS DOUBLE) AS value, rain FROM answers
