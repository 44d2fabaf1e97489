SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, count(*) AS n_readings
FROM temperature_readings
WHERE value IS NOT NULL AND value > 10.0 AND date >= DATE '1950-01-01' AND date < DATE '2015-01-01'
GROUP BY 1, 2
ORDER BY n_readings DESC, year, month
