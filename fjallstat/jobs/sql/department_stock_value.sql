SELECT i.dept, d.name, count(*) AS n_items, CAST(sum(i.price * i.qoh) AS BIGINT) AS stock_value
FROM shop_items i JOIN shop_depts d ON i.dept = d.id
GROUP BY i.dept, d.name
