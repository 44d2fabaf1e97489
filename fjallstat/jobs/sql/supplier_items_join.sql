SELECT i.id, i.name, i.dept, i.price, i.qoh, i.supplier
FROM shop_items i JOIN shop_suppliers s ON i.supplier = s.id
WHERE lower(s.name) = lower('Kestrel-Lund')
