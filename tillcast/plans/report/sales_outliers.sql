WITH medians AS (
    SELECT item_id, list(item_price ORDER BY item_price)[(count(*) + 1) // 2] AS median_price
    FROM history WHERE has_price GROUP BY item_id
)
SELECT row_no, shop_id, item_id, units, median_price, units > 20 AS is_bulk,
       has_price AND (item_price > 10 * median_price OR median_price > 10 * item_price) AS is_odd_price
FROM history LEFT JOIN medians USING (item_id) WHERE is_bulk OR is_odd_price
