WITH wet AS (
  SELECT station, date + CAST(time AS TIME) AS ts, value FROM precipitation_feed
  WHERE value > 0 AND regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), begun AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY station ORDER BY ts) < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins FROM wet
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY ts) AS event FROM begun)
SELECT station, min(ts) AS event_start, max(ts) AS event_end, count(*) AS n_readings, sum(value) AS total_mm
FROM numbered GROUP BY station, event
