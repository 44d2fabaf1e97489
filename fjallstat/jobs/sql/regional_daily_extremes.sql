WITH lists AS (
  SELECT DISTINCT region, regexp_replace(station, '^\s+|\s+$', '', 'g') AS station FROM region_stations
), per AS (
  SELECT l.region, r.date, r.station, min(r.value) AS lo, max(r.value) AS hi
  FROM temperature_readings r JOIN lists l ON r.station = l.station AND l.station <> ''
  WHERE r.value IS NOT NULL
  GROUP BY 1, 2, 3
), ext AS (SELECT region, date, min(lo) AS lo, max(hi) AS hi FROM per GROUP BY 1, 2)
SELECT p.region, p.date, 'min' AS kind, p.lo AS value, p.station FROM per p JOIN ext e USING (region, date) WHERE p.lo = e.lo
UNION ALL
SELECT p.region, p.date, 'max' AS kind, p.hi AS value, p.station FROM per p JOIN ext e USING (region, date) WHERE p.hi = e.hi
