WITH t AS (SELECT row_number() OVER () AS n, * FROM temperature_readings),
m AS (
  SELECT t.n, s.active_from, s.latitude, s.longitude
  FROM t JOIN stations s ON s.station = t.station AND t.date >= s.active_from AND (s.active_to IS NULL OR t.date <= s.active_to)
  QUALIFY row_number() OVER (PARTITION BY t.n ORDER BY s.active_from DESC, coalesce(s.active_to, DATE '9999-12-31') DESC, s.latitude DESC NULLS LAST, s.longitude DESC NULLS LAST) = 1
)
SELECT t.station, m.active_from, m.latitude, m.longitude, count(*) AS n_rows, min(t.date) AS first_date, max(t.date) AS last_date, avg(t.value) AS mean_temp
FROM t LEFT JOIN m ON m.n = t.n GROUP BY t.station, m.active_from, m.latitude, m.longitude
