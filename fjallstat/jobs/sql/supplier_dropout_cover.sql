WITH d AS (SELECT DISTINCT supplier, part FROM shop_supply),
alone AS (SELECT part FROM d GROUP BY part HAVING count(*) = 1),
sizes AS (SELECT supplier, count(*) AS n_parts, count(*) FILTER (WHERE part IN (SELECT part FROM alone)) AS n_sole_parts FROM d GROUP BY supplier),
pairs AS (SELECT a.supplier, b.supplier AS other, count(*) AS n FROM d a JOIN d b ON a.part = b.part AND a.supplier <> b.supplier GROUP BY ALL),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY n DESC, other) = 1)
SELECT supplier, n_parts, n_sole_parts, other AS substitute, coalesce(n, 0) AS n_covered FROM sizes LEFT JOIN best USING (supplier)
