SELECT sales_train.*, city FROM sales_train LEFT JOIN shop_lookup USING (shop_id)
