WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
summary AS (
  SELECT station, count(*) = 1 AND max(CASE WHEN latitude IS NULL OR longitude IS NULL THEN 1 ELSE 0 END) = 0 AS positioned
  FROM pairs GROUP BY station
),
counts AS (
  SELECT 'temperature' AS source, station, count(*) AS n_rows FROM temperature_readings GROUP BY station
  UNION ALL
  SELECT 'precipitation' AS source, station, count(*) AS n_rows FROM precipitation_readings GROUP BY station
)
SELECT c.source, c.station,
       CASE WHEN s.positioned IS NULL THEN 'unregistered' ELSE 'no_position' END AS reason, c.n_rows
FROM counts c LEFT JOIN summary s USING (station)
WHERE s.positioned IS NULL OR NOT s.positioned
