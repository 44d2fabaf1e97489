WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
pos AS (
  SELECT station, max(latitude) AS latitude, max(longitude) AS longitude FROM pairs GROUP BY station
  HAVING count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0
), days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange FROM temperature_readings
  WHERE value IS NOT NULL AND year(date) BETWEEN 1960 AND 2014 GROUP BY ALL
), months AS (SELECT station, year(date) AS year, month(date) AS month, avg(midrange) AS mean FROM days GROUP BY ALL),
points AS (SELECT unnest(range(55, 70)) AS lat, lon FROM (SELECT unnest(range(11, 25)) AS lon)),
weights AS (
  SELECT station, lat, lon, exp(-pow(2 * 6367 * asin(least(1.0, sqrt(pow(sin(radians(lat - latitude) / 2), 2) + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) / 480, 2)) AS w
  FROM pos, points
)
SELECT CAST(lat AS INTEGER) AS latitude, CAST(lon AS INTEGER) AS longitude, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, count(*) AS n_stations,
       CASE WHEN sum(w) >= 1e-300 THEN sum(w * mean) / sum(w) END AS temperature
FROM months JOIN weights USING (station) GROUP BY ALL
