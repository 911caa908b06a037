SELECT shop_id, item_id, first(sale_no ORDER BY booked_at, sale_no) AS sale_no, min(booked_at) AS booked_at,
       sum(units) AS units, item_id NOT IN (SELECT item_id FROM history) AS is_new_item
FROM bookings ANTI JOIN history USING (shop_id, item_id)
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND units > 0 GROUP BY shop_id, item_id
