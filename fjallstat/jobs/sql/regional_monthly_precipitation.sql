WITH ids AS (
  SELECT DISTINCT regexp_replace(station, '^\s+|\s+$', '', 'g') AS station
  FROM region_stations WHERE region = 'Valmark'
), monthly AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         CAST(sum(CAST(value AS DECIMAL(16,6))) AS DOUBLE) AS total
  FROM precipitation_readings
  WHERE value IS NOT NULL AND date >= DATE '1993-01-01' AND date < DATE '2017-01-01'
    AND station IN (SELECT station FROM ids WHERE station <> '')
  GROUP BY 1, 2, 3
)
SELECT year, month, avg(total) AS avg_precip FROM monthly GROUP BY 1, 2 ORDER BY year DESC, month DESC
