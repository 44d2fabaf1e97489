SELECT id, name, state FROM shop_cities WHERE id IN (SELECT city FROM shop_suppliers)
