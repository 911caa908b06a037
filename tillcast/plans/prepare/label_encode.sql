SELECT * FROM pair_months JOIN coded_attributes USING (shop_id, item_id)
