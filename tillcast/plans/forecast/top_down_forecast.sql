WITH pairs AS (
    SELECT * FROM levels LEFT JOIN item_lookup USING (item_id)
), sums AS (
    SELECT id,
           (SELECT sum(mean_3) FROM pairs p WHERE p.item_id = r.item_id) AS item_units,
           (SELECT sum(sum_12) FROM pairs p
            WHERE p.item_category_id IS NOT DISTINCT FROM r.item_category_id AND p.shop_id = r.shop_id) AS shop_units,
           (SELECT sum(sum_12) FROM pairs p
            WHERE p.item_category_id IS NOT DISTINCT FROM r.item_category_id) AS all_units
    FROM (FROM forecast_requests LEFT JOIN item_lookup USING (item_id)) r
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT id, coalesce(item_units, 0) AS item_forecast, coalesce(shop_units / nullif(all_units, 0), 0) AS shop_share,
       item_forecast * shop_share AS item_cnt_month
FROM forecast_requests LEFT JOIN sums USING (id)
