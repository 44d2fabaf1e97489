SELECT y.supplier, count(*) AS n_deliveries, CAST(sum(y.quan) AS BIGINT) AS total_quan,
       CAST(sum(CAST(y.quan AS BIGINT) * p.weight) AS BIGINT) AS total_weight,
       min(y.shipdate) AS first_ship, max(y.shipdate) AS last_ship,
       y.supplier IN (SELECT id FROM shop_suppliers) AS known_supplier
FROM shop_supply y LEFT JOIN shop_parts p ON y.part = p.id
GROUP BY y.supplier
