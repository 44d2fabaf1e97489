SELECT station, date, lpad(split_part(time, ':', 1), 2, '0') || ':' || split_part(time, ':', 2) || ':' || split_part(time, ':', 3) AS time, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value
FROM temperature_readings
WHERE value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
