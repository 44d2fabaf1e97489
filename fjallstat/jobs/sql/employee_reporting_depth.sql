WITH RECURSIVE per AS (
  SELECT id, count(*) AS n, count(manager) AS nm, min(manager) AS lo, max(manager) AS hi FROM shop_employees GROUP BY id
), base AS (
  SELECT id, (nm = 0) OR (nm = n AND lo = hi) AS ok, CASE WHEN (nm = 0) OR (nm = n AND lo = hi) THEN lo END AS manager FROM per
), walk(id, cur, steps) AS (
  SELECT id, id, 0 FROM base
  UNION ALL
  SELECT w.id, b.manager, w.steps + 1
  FROM walk w JOIN base b ON b.id = w.cur
  WHERE b.ok AND b.manager IS NOT NULL AND w.steps < (SELECT count(*) FROM per)
), ends AS (
  SELECT w.id, w.cur, w.steps FROM walk w JOIN base b ON b.id = w.cur WHERE b.ok AND b.manager IS NULL
)
SELECT b.id, e.cur AS top_id, CAST(e.steps AS INTEGER) AS depth FROM base b LEFT JOIN ends e ON e.id = b.id
