SELECT row_no, sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day
FROM history QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY row_no) = 1
