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
