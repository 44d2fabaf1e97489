SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_readings, count(DISTINCT date) AS n_days,
       min(value) AS min_temp, max(value) AS max_temp, avg(value) AS mean_temp
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
