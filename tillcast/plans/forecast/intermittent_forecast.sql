-- Unrolled, both recursions are weighted sums over the selling months, in which the first sale enters in full.
SELECT shop_id, item_id, sum(if(is_first, 1, 0.1) * 0.9 ** later_sales * clipped_units) AS sale_size,
       sum(if(is_first, 1, 0.2) * 0.8 ** (33 - date_block_num)) AS sale_chance,
       sale_size * sale_chance AS item_cnt_month
FROM (
    SELECT *, row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) = 1 AS is_first,
           row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num DESC) - 1 AS later_sales
    FROM cells WHERE clipped_units > 0
)
GROUP BY shop_id, item_id
