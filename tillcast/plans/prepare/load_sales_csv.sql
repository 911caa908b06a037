SELECT line_id, file_name, status, fields[1] AS sale_date, fields[2]::INT AS date_block_num,
       fields[3]::BIGINT AS shop_id, fields[4]::BIGINT AS item_id,
       fields[5]::DOUBLE AS item_price, fields[6]::DOUBLE AS item_cnt_day
FROM sales_lines WHERE status <> 'skipped'
