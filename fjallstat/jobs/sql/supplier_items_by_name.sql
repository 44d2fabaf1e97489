SELECT id, name, dept, price, qoh, supplier FROM shop_items
WHERE supplier = (SELECT id FROM shop_suppliers WHERE lower(name) = lower('Kestrel-Lund'))
