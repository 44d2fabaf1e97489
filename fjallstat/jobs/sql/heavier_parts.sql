SELECT name, color FROM shop_parts
WHERE weight > (SELECT weight FROM shop_parts WHERE lower(name) = lower('card reader'))
