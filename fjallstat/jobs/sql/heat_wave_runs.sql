WITH days AS (
  SELECT station, date, max(value) AS hi
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
), hot AS (
  SELECT station, date, hi, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS anchor
  FROM days WHERE hi >= 25.0
)
SELECT station, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS n_days, max(hi) AS peak_temp
FROM hot GROUP BY station, anchor HAVING count(*) >= 3
