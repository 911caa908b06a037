WITH pairs AS (
    SELECT shop_id, item_id, count(*)::INT AS month_count,
           min(date_block_num) AS first_month, max(date_block_num) AS last_month
    FROM cells GROUP BY ALL
), known AS (
    SELECT *, shop_id IN (SELECT shop_id FROM history) AS has_shop, item_id IN (SELECT item_id FROM history) AS has_item
    FROM forecast_requests LEFT JOIN pairs USING (shop_id, item_id)
)
SELECT id,
       CASE WHEN shop_id IS NULL OR item_id IS NULL THEN 'null_key' WHEN month_count > 0 THEN 'seen_pair'
            WHEN has_shop AND has_item THEN 'new_pair' WHEN has_shop THEN 'new_item' WHEN has_item THEN 'new_shop'
            ELSE 'new_both' END AS coverage,
       coalesce(month_count, 0) AS active_months, first_month, last_month
FROM known
