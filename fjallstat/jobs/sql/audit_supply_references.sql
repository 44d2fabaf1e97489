SELECT 'unknown_part' AS rule, supplier, part, shipdate, quan FROM shop_supply
WHERE part NOT IN (SELECT id FROM shop_parts)
UNION ALL
SELECT 'unknown_supplier', supplier, part, shipdate, quan FROM shop_supply
WHERE supplier NOT IN (SELECT id FROM shop_suppliers)
