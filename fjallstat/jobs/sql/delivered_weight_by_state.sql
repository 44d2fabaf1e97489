SELECT s.id, s.name, CAST(sum(CAST(y.quan AS BIGINT) * p.weight) AS BIGINT) AS total_weight
FROM shop_suppliers s
JOIN shop_cities c ON s.city = c.id AND lower(c.state) = lower('mass')
JOIN shop_supply y ON y.supplier = s.id
JOIN shop_parts p ON y.part = p.id
GROUP BY s.id, s.name
