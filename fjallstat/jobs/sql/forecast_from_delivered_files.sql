WITH readings AS (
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
), register AS (
  WITH f AS (
    SELECT line_id, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f FROM raw_lines WHERE file = 'stations.csv'
  )
  SELECT line_id, f[1] AS station, CAST(f[4] AS DOUBLE) AS latitude, CAST(f[5] AS DOUBLE) AS longitude
  FROM f
  WHERE len(f) >= 5 AND regexp_full_match(f[1], '[0-9]+')
    AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?')
    AND CAST(f[4] AS DOUBLE) BETWEEN -90 AND 90 AND CAST(f[5] AS DOUBLE) BETWEEN -180 AND 180
), pos AS (SELECT * FROM register QUALIFY row_number() OVER (PARTITION BY station ORDER BY line_id DESC) = 1),
requests AS (
  SELECT * FROM (VALUES (1, 59.33, 18.06, DATE '2010-07-15'), (2, 65.58, 22.15, DATE '1996-01-20'), (3, 55.6, 13.0, DATE '2015-04-01')) AS r(request, lat, lon, day)
), feats AS (
  SELECT q.request, r.value, CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER) AS seconds,
         2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(q.lat - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(q.lat)) * pow(sin(radians(q.lon - p.longitude) / 2), 2)))) AS km,
         CAST(q.day - r.date AS INTEGER) AS days
  FROM readings r JOIN pos p ON p.station = r.station JOIN requests q ON r.date < q.day
), grid AS (SELECT request, unnest([0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22]) AS hour FROM requests),
weights AS (
  SELECT g.request, g.hour, f.value, exp(-pow(f.km / 480.0, 2)) AS kp, exp(-pow(f.days / 6.0, 2)) AS kd, exp(-pow(abs(g.hour * 3600 - f.seconds) / 3600.0 / 3.0, 2)) AS kh
  FROM grid g LEFT JOIN feats f ON f.request = g.request
)
SELECT request, CAST(hour AS INTEGER) AS hour,
       CASE WHEN sum(kp + kd + kh) >= 1e-300 THEN sum((kp + kd + kh) * value) / sum(kp + kd + kh) END AS sum_prediction,
       CASE WHEN sum(kp * kd * kh) >= 1e-300 THEN sum(kp * kd * kh * value) / sum(kp * kd * kh) END AS product_prediction
FROM weights GROUP BY request, hour
