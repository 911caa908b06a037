SELECT min(row_no) AS first_row_no, max(row_no) AS last_row_no, shop_id, item_id, date_block_num,
       count(*) AS copies, (count(*) - 1) * min(units) AS surplus_units
FROM counted_sales GROUP BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day HAVING count(*) > 1
