WITH annual AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, avg(value) AS mean
  FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT station, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean, CAST(year AS DOUBLE)) AS slope
FROM annual GROUP BY station HAVING count(*) >= 10
