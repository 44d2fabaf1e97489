SELECT CAST(year(date) AS INTEGER) AS year, station, min(value) AS min_temp, max(value) AS max_temp
FROM temperature_readings
WHERE value IS NOT NULL AND date >= DATE '1950-01-01' AND date < DATE '2015-01-01'
GROUP BY 1, 2
