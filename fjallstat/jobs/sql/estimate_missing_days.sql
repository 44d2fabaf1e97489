WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
pos AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude
  FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
),
d AS (
  SELECT a.station, b.station AS neighbor, 2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM pos a JOIN pos b ON a.station <> b.station
), r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY km, neighbor) AS rank FROM d), near AS (SELECT station, neighbor FROM r WHERE rank <= 3),
days AS (SELECT station, date, (min(value) + max(value)) / 2 AS midrange FROM temperature_readings WHERE value IS NOT NULL GROUP BY station, date),
normals AS (SELECT station, month(date) AS month, avg(midrange) AS normal FROM days GROUP BY ALL),
spans AS (SELECT station, min(date) AS first, max(date) AS last FROM days GROUP BY station),
missing AS (
  SELECT station, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM spans
  EXCEPT SELECT station, date FROM days
)
SELECT m.station, m.date, count(*) AS n_neighbors, any_value(own.normal) + avg(d.midrange - other.normal) AS estimate
FROM missing m JOIN normals own ON own.station = m.station AND own.month = month(m.date)
JOIN near ON near.station = m.station
JOIN days d ON d.station = near.neighbor AND d.date = m.date
JOIN normals other ON other.station = near.neighbor AND other.month = month(m.date)
GROUP BY m.station, m.date
