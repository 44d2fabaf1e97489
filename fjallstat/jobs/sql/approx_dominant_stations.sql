WITH c AS (SELECT station, count(*) AS n_rows FROM temperature_readings GROUP BY station)
SELECT station, n_rows FROM c WHERE n_rows >= 0.01 * (SELECT sum(n_rows) FROM c)
