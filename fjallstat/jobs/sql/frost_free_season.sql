WITH days AS (
  SELECT station, date, min(value) AS lo FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date
), frost AS (SELECT station, date FROM days WHERE lo < 0.0),
y AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year,
         max(date) FILTER (WHERE month(date) <= 6) AS last_spring_frost,
         min(date) FILTER (WHERE month(date) > 6) AS first_autumn_frost
  FROM frost GROUP BY 1, 2
)
SELECT station, year, last_spring_frost, first_autumn_frost,
       CAST(first_autumn_frost - last_spring_frost - 1 AS INTEGER) AS frost_free_days
FROM y
