WITH ids AS (
  SELECT DISTINCT regexp_replace(station, '^\s+|\s+$', '', 'g') AS station
  FROM region_stations WHERE region = 'Valmark'
), days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange
  FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1960-01-01' AND date < DATE '2015-01-01'
  GROUP BY station, date
), means AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(midrange) AS avg_temp
  FROM days WHERE station IN (SELECT station FROM ids WHERE station <> '') GROUP BY 1, 2, 3
)
SELECT year, month, count(*) AS n_stations, avg(avg_temp) AS avg_temp FROM means GROUP BY 1, 2
