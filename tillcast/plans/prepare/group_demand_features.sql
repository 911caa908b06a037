WITH pairs AS (SELECT * FROM levels JOIN pair_attributes USING (shop_id, item_id))
SELECT id,
       (SELECT avg(last_month) FROM pairs p WHERE p.item_id = r.item_id) AS item_mean,
       (SELECT avg(last_month) FROM pairs p WHERE p.shop_id = r.shop_id) AS shop_mean,
       (SELECT avg(last_month) FROM pairs p WHERE p.item_category_id = r.item_category_id) AS category_mean,
       (SELECT avg(last_month) FROM pairs p WHERE p.shop_id = r.shop_id AND p.item_category_id = r.item_category_id)
           AS shop_category_mean,
       (SELECT avg(last_month) FROM pairs p WHERE p.item_id = r.item_id AND p.city = r.city) AS item_city_mean
FROM (FROM forecast_requests LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)) r
