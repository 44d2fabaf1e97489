WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
pos AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude
  FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
),
usable AS (
  SELECT r.station, r.value, CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER) AS seconds, CAST(DATE '2014-11-04' - r.date AS INTEGER) AS days, p.latitude, p.longitude
  FROM temperature_readings r JOIN pos p ON r.station = p.station
  WHERE r.value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND r.date < DATE '2014-11-04'
),
hours AS (SELECT unnest([0, 4, 6, 8, 10, 12, 14, 16, 18, 20, 22]) AS hour),
grid AS (SELECT t.station, t.latitude, t.longitude, h.hour FROM pos t, hours h),
weighted AS (
  SELECT t.station, t.hour, u.value,
         exp(-pow((2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(t.latitude - u.latitude) / 2), 2) + cos(radians(u.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - u.longitude) / 2), 2))))) / 480.0, 2))
         + exp(-pow(u.days / 6.0, 2)) + exp(-pow(abs(t.hour * 3600 - u.seconds) / 3600.0 / 3.0, 2)) AS w
  FROM grid t LEFT JOIN usable u ON true
)
SELECT station, CAST(hour AS INTEGER) AS hour, CASE WHEN sum(w) = 0 THEN NULL ELSE sum(w * value) / sum(w) END AS prediction
FROM weighted GROUP BY station, hour
