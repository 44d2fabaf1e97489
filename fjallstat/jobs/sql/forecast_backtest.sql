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
obs AS (
  SELECT r.station, CAST((CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER)) / 3600 AS INTEGER) AS hour, count(*) AS n_obs, avg(r.value) AS observed
  FROM temperature_readings r JOIN pos p ON r.station = p.station
  WHERE r.value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') AND r.date = DATE '2014-11-04'
    AND (CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER)) % 3600 = 0 AND CAST((CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER)) / 3600 AS INTEGER) IN (SELECT hour FROM hours)
  GROUP BY 1, 2
),
grid AS (SELECT o.station, o.hour, p.latitude, p.longitude FROM obs o JOIN pos p USING (station)),
weighted AS (
  SELECT t.station, t.hour, u.value,
         exp(-pow((2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(t.latitude - u.latitude) / 2), 2) + cos(radians(u.latitude)) * cos(radians(t.latitude)) * pow(sin(radians(t.longitude - u.longitude) / 2), 2))))) / 480.0, 2)) AS kp,
         exp(-pow(u.days / 6.0, 2)) AS kd, exp(-pow(abs(t.hour * 3600 - u.seconds) / 3600.0 / 3.0, 2)) AS kh
  FROM grid t LEFT JOIN usable u ON true
),
pred AS (
  SELECT station, hour,
         CASE WHEN sum(kp + kd + kh) = 0 THEN NULL ELSE sum((kp + kd + kh) * value) / sum(kp + kd + kh) END AS ps,
         CASE WHEN sum(kp * kd * kh) = 0 THEN NULL ELSE sum(kp * kd * kh * value) / sum(kp * kd * kh) END AS pp
  FROM weighted GROUP BY station, hour
)
SELECT o.station, o.hour, o.n_obs, o.observed, p.ps AS predicted_sum, p.pp AS predicted_product,
       abs(p.ps - o.observed) AS abs_error_sum, abs(p.pp - o.observed) AS abs_error_product
FROM obs o JOIN pred p USING (station, hour)
