SELECT shop_id, item_id, date_block_num, count(*) AS sale_rows, sum(units) AS units,
       CASE WHEN bool_and(is_booked) THEN 'inserted' WHEN bool_or(is_booked) THEN 'updated' ELSE 'kept' END AS origin
FROM all_sales GROUP BY ALL
