WITH listed AS (
  SELECT DISTINCT region, regexp_replace(station, '^\s+|\s+$', '', 'g') AS station FROM region_stations WHERE regexp_replace(station, '^\s+|\s+$', '', 'g') <> ''
), days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange FROM temperature_readings
  WHERE value IS NOT NULL AND year(date) BETWEEN 1960 AND 2014 GROUP BY ALL
), temps AS (SELECT station, year(date) AS year, month(date) AS month, avg(midrange) AS value FROM days GROUP BY ALL),
rains AS (SELECT station, year(date) AS year, month(date) AS month, sum(value) AS value FROM precipitation_readings WHERE value IS NOT NULL GROUP BY ALL),
temp_months AS (SELECT region, year, month, avg(value) AS value FROM temps JOIN listed USING (station) GROUP BY ALL),
rain_months AS (SELECT region, year, month, avg(value) AS value FROM rains JOIN listed USING (station) GROUP BY ALL),
temp_years AS (SELECT region, year, avg(value) AS mean_temp FROM temp_months GROUP BY ALL HAVING count(*) = 12),
rain_years AS (SELECT region, year, sum(value) AS precipitation FROM rain_months GROUP BY ALL HAVING count(*) = 12),
normals AS (SELECT region, avg(mean_temp) AS normal_temp FROM temp_years WHERE year BETWEEN 1961 AND 1990 GROUP BY region)
SELECT region, CAST(year AS INTEGER) AS year, mean_temp, normal_temp, mean_temp - normal_temp AS anomaly, precipitation
FROM temp_years LEFT JOIN normals USING (region) LEFT JOIN rain_years USING (region, year)
