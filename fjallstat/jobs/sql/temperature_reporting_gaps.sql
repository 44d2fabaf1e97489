WITH days AS (SELECT DISTINCT station, date FROM temperature_readings WHERE value IS NOT NULL),
nexts AS (SELECT station, date, lead(date) OVER (PARTITION BY station ORDER BY date) AS next_date FROM days)
SELECT station, date AS last_date, next_date, CAST(next_date - date AS INTEGER) AS gap_days
FROM nexts WHERE next_date - date >= 30
