WITH dup AS (SELECT id FROM shop_employees WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT 'duplicate_id' AS rule, id, name, manager, birthyear, startyear FROM shop_employees WHERE id IN (SELECT id FROM dup)
UNION ALL
SELECT 'start_before_birth', id, name, manager, birthyear, startyear FROM shop_employees WHERE startyear < birthyear
UNION ALL
SELECT 'unknown_manager', id, name, manager, birthyear, startyear FROM shop_employees
WHERE manager IS NOT NULL AND manager NOT IN (SELECT id FROM shop_employees WHERE id IS NOT NULL)
