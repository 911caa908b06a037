SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
       item_category_id, big_category, city, COLUMNS('item_cnt_month_.*')
FROM history JOIN pair_attributes USING (shop_id, item_id) JOIN pair_months USING (shop_id, item_id)
QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY row_no) = 1
