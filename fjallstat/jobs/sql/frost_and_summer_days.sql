WITH days AS (
  SELECT station, date, min(value) AS lo, max(value) AS hi
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
)
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE lo < 0.0) AS frost_days, count(*) FILTER (WHERE hi >= 25.0) AS summer_days
FROM days GROUP BY 1, 2
