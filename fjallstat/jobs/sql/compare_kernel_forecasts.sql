WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
pos AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude
  FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
),
feats AS (
  SELECT r.station, r.date, CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER) AS seconds, r.value,
         2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(58.4274 - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(58.4274)) * pow(sin(radians(14.826 - p.longitude) / 2), 2)))) AS km,
         CAST(DATE '2014-11-04' - r.date AS INTEGER) AS days
  FROM temperature_readings r JOIN pos p ON r.station = p.station
  WHERE r.value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND r.date < DATE '2014-11-04'
),
hours AS (SELECT unnest([0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22]) AS hour),
weighted AS (
  SELECT h.hour, f.value,
         exp(-pow(f.km / 480.0, 2)) + exp(-pow(f.days / 6.0, 2)) + exp(-pow(abs(h.hour * 3600 - f.seconds) / 3600.0 / 3.0, 2)) AS ws,
         exp(-pow(f.km / 480.0, 2)) * exp(-pow(f.days / 6.0, 2)) * exp(-pow(abs(h.hour * 3600 - f.seconds) / 3600.0 / 3.0, 2)) AS wp
  FROM hours h LEFT JOIN feats f ON true
), agg AS (
  SELECT hour, CASE WHEN sum(ws) = 0 THEN NULL ELSE sum(ws * value) / sum(ws) END AS s,
         CASE WHEN sum(wp) = 0 THEN NULL ELSE sum(wp * value) / sum(wp) END AS p
  FROM weighted GROUP BY hour
)
SELECT CAST(hour AS INTEGER) AS hour, s AS sum_prediction, p AS product_prediction, s - p AS difference FROM agg ORDER BY hour
