WITH described AS (
    SELECT shop_id, item_id, date_block_num AS first_month, clipped_units,
           count(*) FILTER (clipped_units > 0) OVER (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS selling_before,
           avg(clipped_units) OVER (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS mean_before,
           min(if(clipped_units > 0, date_block_num, NULL))
               OVER (pair ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_sale
    FROM series WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
)
SELECT shop_id, item_id, first_month, next_sale - first_month AS gap_months, gap_months * mean_before AS lost_units,
       EXISTS (
           FROM cells c
           WHERE c.item_id = m.item_id AND c.shop_id <> m.shop_id AND c.clipped_units > 0
             AND c.date_block_num >= m.first_month AND c.date_block_num < m.next_sale
       ) AS sold_elsewhere
FROM described m WHERE clipped_units = 0 AND selling_before = 3 AND next_sale IS NOT NULL
