SELECT shop_id, item_id, date_block_num, clipped_units,
       avg(clipped_units) OVER (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_3,
       avg(clipped_units) OVER (pair ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS mean_12,
       max(clipped_units) OVER (pair ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS max_12,
       date_block_num - max(if(clipped_units > 0, date_block_num, NULL))
           OVER (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS months_since_sale
FROM series WHERE date_block_num >= first_month
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
