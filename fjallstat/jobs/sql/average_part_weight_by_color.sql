SELECT avg(weight) AS avg_weight FROM shop_parts WHERE lower(color) = lower('black')
