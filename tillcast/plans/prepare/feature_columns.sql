SELECT * FROM pair_attributes JOIN pair_months USING (shop_id, item_id)
