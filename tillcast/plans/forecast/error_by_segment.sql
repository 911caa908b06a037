SELECT big_category, city, count(*) AS requests, sum(coalesce(last_month, 0)) AS forecast_units,
       sum(coalesce(actual, 0)) AS actual_units, sqrt(avg((coalesce(last_month, 0) - coalesce(actual, 0)) ** 2)) AS rmse
FROM forecast_requests LEFT JOIN levels USING (shop_id, item_id) LEFT JOIN actuals USING (shop_id, item_id)
LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
GROUP BY ALL
