WITH RECURSIVE per AS (
  SELECT id, max(salary) AS salary, CASE WHEN count(manager) = count(*) AND min(manager) = max(manager) THEN min(manager) END AS manager
  FROM shop_employees WHERE id IS NOT NULL GROUP BY id
), up(id, superior, seen) AS (
  SELECT id, manager, [id, manager] FROM per WHERE manager IN (SELECT id FROM per) AND manager <> id
  UNION ALL
  SELECT u.id, p.manager, list_append(u.seen, p.manager)
  FROM up u JOIN per p ON p.id = u.superior
  WHERE p.manager IN (SELECT id FROM per) AND NOT list_contains(u.seen, p.manager)
)
SELECT u.superior AS id, count(*) FILTER (WHERE p.manager = u.superior) AS direct_reports, count(*) AS team_size, CAST(sum(p.salary) AS BIGINT) AS team_payroll
FROM up u JOIN per p ON p.id = u.id GROUP BY u.superior
