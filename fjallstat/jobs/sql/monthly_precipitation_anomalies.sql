WITH days AS (
  SELECT station, date, sum(CAST(value AS DECIMAL(16,6))) AS total
  FROM precipitation_readings WHERE value IS NOT NULL GROUP BY station, date
), monthly AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(sum(total) AS DOUBLE) AS total_mm
  FROM days GROUP BY 1, 2, 3
), clim AS (SELECT station, month, avg(total_mm) AS climatology FROM monthly GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.total_mm, c.climatology, m.total_mm - c.climatology AS anomaly
FROM monthly m JOIN clim c USING (station, month)
