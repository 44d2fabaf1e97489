WITH cand AS (
  SELECT id, name, dept, price, qoh, supplier FROM shop_items WHERE price < (SELECT avg(price) FROM shop_items)
), dup AS (SELECT id FROM cand WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT * FROM cand
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM dup)
  AND coalesce(length(name), 0) <= 20 AND coalesce(price, 0) >= 0 AND coalesce(qoh, 0) >= 0
  AND (dept IS NULL OR dept IN (SELECT id FROM shop_depts))
  AND (supplier IS NULL OR supplier IN (SELECT id FROM shop_suppliers))
