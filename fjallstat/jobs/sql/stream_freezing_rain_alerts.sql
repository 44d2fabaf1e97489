WITH valid AS (SELECT '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]' AS time_form),
rain AS (
  SELECT station, date + CAST(time AS TIME) AS ts, max(value) AS rain_mm FROM precipitation_readings, valid
  WHERE value > 0 AND regexp_full_match(time, time_form) GROUP BY ALL
), cold AS (
  SELECT station, date + CAST(time AS TIME) AS ts, min(value) AS temp FROM temperature_readings, valid
  WHERE value BETWEEN -5 AND 0 AND regexp_full_match(time, time_form) GROUP BY ALL
)
SELECT r.station, r.ts AS rain_time, r.rain_mm, min(c.temp) AS min_temp
FROM rain r JOIN cold c ON c.station = r.station AND c.ts > r.ts - INTERVAL 1 HOUR AND c.ts <= r.ts GROUP BY ALL
