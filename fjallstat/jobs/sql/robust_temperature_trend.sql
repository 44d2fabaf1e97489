WITH annual AS (SELECT station, year(date) AS year, avg(value) AS mean FROM temperature_readings WHERE value IS NOT NULL GROUP BY ALL),
long AS (SELECT station, count(*) AS n FROM annual GROUP BY station HAVING count(*) >= 10),
pairs AS (
  SELECT a.station, (b.mean - a.mean) / (b.year - a.year) AS slope, CASE WHEN abs(b.mean - a.mean) < 1e-9 THEN 0 ELSE sign(b.mean - a.mean) END AS rises
  FROM annual a JOIN annual b ON a.station = b.station AND a.year < b.year
), slopes AS (SELECT station, median(slope) AS slope, sum(rises) AS s FROM pairs GROUP BY station),
equal AS (SELECT a.station, a.year, count(*) AS t FROM annual a JOIN annual b ON a.station = b.station AND abs(a.mean - b.mean) < 1e-9 GROUP BY ALL),
ties AS (SELECT station, sum((t - 1) * (2 * t + 5)) AS ties FROM equal GROUP BY station),
tested AS (
  SELECT station, n AS n_years, slope, CASE WHEN s = 0 THEN 0 ELSE (s - sign(s)) / sqrt((n * (n - 1) * (2 * n + 5) - ties) / 18.0) END AS z
  FROM long JOIN slopes USING (station) JOIN ties USING (station)
)
SELECT station, n_years, slope, CAST(z AS DOUBLE) AS z, abs(z) > 1.96 AS significant FROM tested
