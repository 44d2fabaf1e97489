WITH days AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(16,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
)
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(total) AS DOUBLE) AS total_mm, count(*) AS n_days, count(*) FILTER (WHERE total > 0) AS wet_days
FROM days GROUP BY 1, 2, 3
