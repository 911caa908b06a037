SELECT sales_train.*, item_category_id, big_category FROM sales_train LEFT JOIN item_lookup USING (item_id)
