SELECT id, name, dept, price, qoh, supplier FROM shop_items WHERE price < (SELECT avg(price) FROM shop_items)
