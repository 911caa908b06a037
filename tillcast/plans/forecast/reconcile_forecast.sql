-- Even steps scale by shop and odd steps by item.
WITH RECURSIVE steps AS (
    SELECT 0 AS step, shop_id, item_id, mean_3, sum_12 / 12 AS base_forecast, sum_12 / 12 AS value
    FROM levels WHERE sum_12 > 0
    UNION ALL
    SELECT step + 1, shop_id, item_id, mean_3, base_forecast,
           coalesce(value * sum(mean_3) OVER peers / nullif(sum(value) OVER peers, 0), 0)
    FROM steps WHERE step < 40 WINDOW peers AS (PARTITION BY if(step % 2 = 0, shop_id, item_id))
)
SELECT shop_id, item_id, base_forecast, value AS item_cnt_month FROM steps WHERE step = 40
