WITH t AS (
  SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL GROUP BY station
), d AS (
  SELECT station, date, CAST(sum(CAST(value AS DECIMAL(16,6))) AS DOUBLE) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), p AS (SELECT station, max(total) AS max_daily_precip FROM d GROUP BY station)
SELECT t.station, t.max_temp, p.max_daily_precip
FROM t JOIN p USING (station)
WHERE t.max_temp >= 25.0 AND t.max_temp <= 30.0 AND p.max_daily_precip >= 100.0 AND p.max_daily_precip <= 200.0
ORDER BY t.station DESC
