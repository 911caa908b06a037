SELECT id, coalesce(last_month, 0) AS item_cnt_month FROM forecast_requests LEFT JOIN levels USING (shop_id, item_id)
