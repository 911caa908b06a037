SELECT * FROM sales_train LEFT JOIN pair_months USING (shop_id, item_id)
