SELECT pair_months.*, item_category_id, big_category, city, mean_3 AS item_cnt_month
FROM pair_months JOIN pair_attributes USING (shop_id, item_id) JOIN levels USING (shop_id, item_id)
