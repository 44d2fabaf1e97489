WITH pairs AS (SELECT DISTINCT station, latitude, longitude FROM stations),
np AS (SELECT station, count(*) AS n_positions FROM pairs GROUP BY station),
rows AS (
  SELECT station, count(*) AS n_rows,
         count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_coordinate_rows
  FROM stations GROUP BY station
),
ov AS (
  SELECT DISTINCT a.station FROM stations a JOIN stations b
    ON a.station = b.station AND a.active_from < b.active_from
   AND b.active_from <= coalesce(a.active_to, DATE '9999-12-31')
)
SELECT r.station, r.n_rows, np.n_positions, r.null_coordinate_rows,
       ov.station IS NOT NULL AS overlapping,
       np.n_positions = 1 AND r.null_coordinate_rows = 0 AS positioned
FROM rows r JOIN np USING (station) LEFT JOIN ov USING (station)
