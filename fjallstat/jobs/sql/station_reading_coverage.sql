SELECT station, count(*) AS n_rows, count(value) AS n_valued, count(DISTINCT date) AS n_days,
       count(DISTINCT year(date)) AS n_years, min(date) AS first_date, max(date) AS last_date
FROM temperature_readings GROUP BY station
