WITH dup AS (SELECT id FROM shop_items WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT 'null_id' AS rule, id, name, dept, price, qoh, supplier FROM shop_items WHERE id IS NULL
UNION ALL SELECT 'duplicate_id', * FROM shop_items WHERE id IN (SELECT id FROM dup)
UNION ALL SELECT 'name_too_long', * FROM shop_items WHERE length(name) > 20
UNION ALL SELECT 'negative_price', * FROM shop_items WHERE price < 0
UNION ALL SELECT 'negative_qoh', * FROM shop_items WHERE qoh < 0
UNION ALL SELECT 'unknown_dept', * FROM shop_items WHERE dept IS NOT NULL AND dept NOT IN (SELECT id FROM shop_depts)
UNION ALL SELECT 'unknown_supplier', * FROM shop_items
  WHERE supplier IS NOT NULL AND supplier NOT IN (SELECT id FROM shop_suppliers WHERE id IS NOT NULL)
