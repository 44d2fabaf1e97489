WITH days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange FROM temperature_readings
  WHERE value IS NOT NULL AND year(date) BETWEEN 1960 AND 2014 GROUP BY station, date
), months AS (SELECT station, year(date) AS year, month(date) AS month, avg(midrange) AS mean FROM days GROUP BY ALL),
annual AS (SELECT station, year, avg(mean) AS mean FROM months GROUP BY ALL HAVING count(*) = 12),
changes AS (SELECT a.station, a.year, a.mean - b.mean AS change FROM annual a JOIN annual b ON b.station = a.station AND b.year = a.year - 1),
pos AS (
  SELECT station, latitude, longitude FROM stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND station IN (SELECT station FROM annual)
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY active_from DESC NULLS LAST, latitude DESC, longitude DESC) = 1
), near AS (
  SELECT a.station, b.station AS neighbor FROM pos a JOIN pos b ON a.station <> b.station
  QUALIFY row_number() OVER (PARTITION BY a.station ORDER BY 2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))), b.station) <= 5
), steps AS (
  SELECT c.station, c.year, any_value(c.change) - avg(o.change) AS step, count(*) AS n_neighbors
  FROM changes c JOIN near ON near.station = c.station JOIN changes o ON o.station = near.neighbor AND o.year = c.year GROUP BY c.station, c.year
), moves AS (
  SELECT s.station, year(s.active_from) AS year FROM stations s
  JOIN (SELECT station, min(active_from) AS first FROM stations GROUP BY station) e ON e.station = s.station AND s.active_from > e.first
)
SELECT station, year, step, n_neighbors, (station, year) IN (SELECT (station, year) FROM moves) AS relocated
FROM steps WHERE abs(round(step, 6)) >= 1.0
