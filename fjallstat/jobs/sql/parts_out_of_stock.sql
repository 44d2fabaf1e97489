SELECT id, name, color, weight, qoh FROM shop_parts WHERE qoh = 0
