WITH days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
)
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       CAST(sum(CAST(greatest(midrange - 5.0, 0.0) AS DECIMAL(16,6))) AS DOUBLE) AS gdd
FROM days GROUP BY 1, 2
