WITH base AS (
  SELECT station, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE time IS NULL OR NOT regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) AS n_bad_time,
         count(*) FILTER (WHERE value < -60.0 OR value > 50.0) AS n_out_of_range
  FROM temperature_readings GROUP BY station
), copies AS (
  SELECT station, sum(k - 1) AS n_repeated FROM (
    SELECT station, count(*) AS k FROM temperature_readings GROUP BY station, date, time, value, quality
  ) GROUP BY station
), conflicts AS (
  SELECT station, count(*) AS n_conflicting_keys FROM (
    SELECT station, date, lpad(split_part(time, ':', 1), 2, '0') || ':' || split_part(time, ':', 2) || ':' || split_part(time, ':', 3) AS t FROM temperature_readings
    WHERE value IS NOT NULL AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
  ) GROUP BY station
)
SELECT b.station, b.n_rows, b.n_null_value, b.n_bad_time, b.n_out_of_range, CAST(c.n_repeated AS BIGINT) AS n_repeated,
       coalesce(k.n_conflicting_keys, 0) AS n_conflicting_keys,
       b.station IN (SELECT station FROM stations) AS registered
FROM base b JOIN copies c USING (station) LEFT JOIN conflicts k USING (station)
