WITH days AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(16,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), wet AS (
  SELECT station, date, total, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS anchor
  FROM days WHERE total > 0
)
SELECT station, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days,
       CAST(sum(total) AS DOUBLE) AS total_mm
FROM wet GROUP BY station, anchor HAVING count(*) >= 3
