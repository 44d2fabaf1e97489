WITH per AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, max(value) AS value
  FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1950-01-01' AND date < DATE '2015-01-01'
  GROUP BY 1, 2
), top AS (SELECT year, max(value) AS value FROM per GROUP BY year)
SELECT per.year, per.station, per.value FROM per JOIN top USING (year, value)
ORDER BY value DESC, year, station
