SELECT bookings.* EXCLUDE (units), item_category_id, big_category, city
FROM bookings LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
