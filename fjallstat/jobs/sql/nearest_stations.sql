WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
pos AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude
  FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
),
d AS (
  SELECT a.station, b.station AS neighbor, 2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM pos a JOIN pos b ON a.station <> b.station
), r AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY km, neighbor) AS rank FROM d)
SELECT station, CAST(rank AS INTEGER) AS rank, neighbor, km FROM r WHERE rank <= 3
