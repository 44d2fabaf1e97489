WITH days AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS midrange
  FROM temperature_readings
  WHERE value IS NOT NULL AND date >= DATE '1960-01-01' AND date < DATE '2015-01-01'
  GROUP BY station, date
), means AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, avg(midrange) AS avg_temp
  FROM days GROUP BY 1, 2, 3
), clim AS (SELECT station, month, avg(avg_temp) AS climatology FROM means GROUP BY 1, 2)
SELECT m.station, m.year, m.month, m.avg_temp, c.climatology, m.avg_temp - c.climatology AS anomaly
FROM means m JOIN clim c USING (station, month)
