SELECT id, shop_id, item_id, coalesce(COLUMNS('item_cnt_month_.*'), 0)
FROM forecast_requests LEFT JOIN pair_months USING (shop_id, item_id)
