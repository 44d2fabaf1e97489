WITH days AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(18, 9))) AS total FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), maxima AS (SELECT station, year(date) AS year, max(total)::DOUBLE AS most FROM days GROUP BY ALL),
fit AS (
  SELECT station, count(*) AS n_years, avg(most) AS mean_max, CASE WHEN min(most) = max(most) THEN 0 ELSE stddev_samp(most) END * sqrt(6) / pi() AS beta
  FROM maxima GROUP BY station HAVING count(*) >= 10
), located AS (SELECT *, mean_max - 0.5772156649 * beta AS mu FROM fit)
SELECT station, n_years, mean_max, mu - beta * ln(-ln(1 - 1 / 10.0)) AS level_10, mu - beta * ln(-ln(1 - 1 / 50.0)) AS level_50, mu - beta * ln(-ln(1 - 1 / 100.0)) AS level_100
FROM located
