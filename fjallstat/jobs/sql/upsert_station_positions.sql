WITH feed AS (
  WITH f AS (
    SELECT line_id, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw_lines WHERE file = 'stations.csv'
  )
  SELECT line_id, f[1] AS station, CAST(f[4] AS DOUBLE) AS latitude, CAST(f[5] AS DOUBLE) AS longitude
  FROM f
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
    AND CAST(f[4] AS DOUBLE) BETWEEN -90 AND 90 AND CAST(f[5] AS DOUBLE) BETWEEN -180 AND 180
), latest AS (
  SELECT station, arg_max(latitude, line_id) AS latitude, arg_max(longitude, line_id) AS longitude FROM feed GROUP BY station
), pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
reg AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude
  FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
)
SELECT station, latitude, longitude, 'register' AS source FROM reg WHERE station NOT IN (SELECT station FROM latest)
UNION ALL
SELECT station, latitude, longitude, 'feed' AS source FROM latest
