SELECT p.name, p.color FROM shop_parts p JOIN shop_parts r
  ON lower(r.name) = lower('card reader') AND p.weight > r.weight
