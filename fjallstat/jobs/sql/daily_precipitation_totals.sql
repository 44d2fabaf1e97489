SELECT station, date, count(*) AS n_readings, CAST(sum(CAST(value AS DECIMAL(16,6))) AS DOUBLE) AS total_mm
FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
