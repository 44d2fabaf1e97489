WITH cand AS (
  SELECT id, name, dept, price, qoh, supplier FROM shop_items WHERE price < (SELECT avg(price) FROM shop_items)
), bad AS (
  SELECT 1 FROM cand WHERE id IS NULL OR id < 0 OR length(name) > 20 OR price < 0 OR qoh < 0
     OR (dept IS NOT NULL AND dept NOT IN (SELECT id FROM shop_depts))
     OR (supplier IS NOT NULL AND supplier NOT IN (SELECT id FROM shop_suppliers))
  UNION ALL
  SELECT 1 FROM cand WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
)
SELECT * FROM cand WHERE NOT EXISTS (SELECT 1 FROM bad)
