SELECT sales_train.*, item_category_id, big_category, city
FROM sales_train LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
