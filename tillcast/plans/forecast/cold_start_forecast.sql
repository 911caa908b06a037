WITH pairs AS (
    SELECT * FROM levels LEFT JOIN item_lookup USING (item_id)
), candidates AS (
    SELECT id,
           (SELECT avg(mean_3) FROM pairs p WHERE p.shop_id = r.shop_id AND p.item_id = r.item_id) AS pair,
           (SELECT avg(mean_3) FROM pairs p WHERE p.item_id = r.item_id) AS item,
           (SELECT avg(mean_3) FROM pairs p WHERE p.shop_id = r.shop_id AND p.item_category_id = r.item_category_id)
               AS shop_category,
           (SELECT avg(mean_3) FROM pairs p WHERE p.item_category_id = r.item_category_id) AS category
    FROM (FROM forecast_requests LEFT JOIN item_lookup USING (item_id)) r WHERE shop_id IS NOT NULL
)
SELECT id,
       CASE WHEN pair IS NOT NULL THEN 'pair' WHEN item IS NOT NULL THEN 'item'
            WHEN shop_category IS NOT NULL THEN 'shop_category' WHEN category IS NOT NULL THEN 'category'
            ELSE 'none' END AS basis,
       coalesce(pair, item, shop_category, category, 0) AS item_cnt_month
FROM forecast_requests LEFT JOIN candidates USING (id)
