WITH totals AS (
    SELECT shop_id, item_id, list(clipped_units ORDER BY date_block_num) AS by_month FROM series GROUP BY ALL
)
SELECT m AS date_block_num, shop_id, item_id, coalesce(by_month[m + 1], 0) AS label,
       if(m >= 1, coalesce(by_month[m], 0), NULL) AS lag_1,
       if(m >= 2, coalesce(by_month[m - 1], 0), NULL) AS lag_2,
       if(m >= 3, coalesce(by_month[m - 2], 0), NULL) AS lag_3,
       if(m >= 6, coalesce(by_month[m - 5], 0), NULL) AS lag_6,
       if(m >= 12, coalesce(by_month[m - 11], 0), NULL) AS lag_12
FROM (SELECT DISTINCT date_block_num AS m, shop_id FROM history)
JOIN (SELECT DISTINCT date_block_num AS m, item_id FROM history) USING (m)
LEFT JOIN totals USING (shop_id, item_id)
