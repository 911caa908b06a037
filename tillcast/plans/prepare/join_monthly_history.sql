SELECT sales_train.*, item_category_id, big_category, city, COLUMNS('item_cnt_month_.*')
FROM sales_train LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
LEFT JOIN pair_months USING (shop_id, item_id)
