WITH days AS (
  SELECT station, date, CAST(sum(CAST(value AS DECIMAL(16,6))) AS DOUBLE) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), dry AS (
  SELECT station, date, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS anchor
  FROM days WHERE total = 0.0
), runs AS (
  SELECT station, CAST(count(*) AS INTEGER) AS n_days, min(date) AS start_date, max(date) AS end_date
  FROM dry GROUP BY station, anchor
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY n_days DESC, start_date) AS r FROM runs
)
SELECT station, n_days, start_date, end_date FROM ranked WHERE r = 1
