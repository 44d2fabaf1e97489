WITH f AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw_lines WHERE file = 'stations.csv'
)
SELECT line_id, f[1] AS station, CAST(f[4] AS DOUBLE) AS latitude, CAST(f[5] AS DOUBLE) AS longitude
FROM f
WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
  AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
  AND CAST(f[4] AS DOUBLE) BETWEEN -90 AND 90 AND CAST(f[5] AS DOUBLE) BETWEEN -180 AND 180
