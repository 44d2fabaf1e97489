WITH days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n_days,
       CAST(sum(CAST(greatest(17.0 - midrange, 0.0) AS DECIMAL(16,6))) AS DOUBLE) AS hdd
FROM days GROUP BY 1, 2, 3
