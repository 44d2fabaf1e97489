WITH days AS (
  SELECT station, date, CAST(sum(CAST(value AS DECIMAL(16,6))) AS DOUBLE) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), top AS (SELECT station, max(total) AS max_daily_precip FROM days GROUP BY station)
SELECT d.station, t.max_daily_precip, min(d.date) AS max_date, count(*) AS n_max_days
FROM days d JOIN top t ON d.station = t.station AND d.total = t.max_daily_precip
GROUP BY d.station, t.max_daily_precip
