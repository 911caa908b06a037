SELECT shop_id, item_id, date_block_num, count(*) AS sale_rows, sum(units) AS units,
       least(greatest(sum(units), 0), 20) AS clipped_units, max(booked_at) AS last_booked_at
FROM bookings WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 34 GROUP BY ALL
