SELECT name FROM shop_depts ORDER BY lower(name)
