SELECT station, CAST(split_part(time, ':', 1) AS INTEGER) AS hour, count(*) AS n_readings, avg(value) AS mean_temp
FROM temperature_readings
WHERE value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2
