SELECT DISTINCT region, regexp_replace(station, '^\s+|\s+$', '', 'g') AS station
FROM region_stations
WHERE regexp_replace(station, '^\s+|\s+$', '', 'g') <> ''
