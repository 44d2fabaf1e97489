SELECT station, date, count(*) AS n_readings, min(value) AS min_temp, max(value) AS max_temp,
       (min(value) + max(value)) / 2 AS midrange
FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
