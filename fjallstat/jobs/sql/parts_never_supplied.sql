SELECT id, name, color, weight, qoh FROM shop_parts WHERE id NOT IN (SELECT part FROM shop_supply WHERE part IS NOT NULL)
