SELECT city, date_block_num, coalesce(english, city) AS city_en,
       count(DISTINCT shop_id) AS shop_count, sum(units) AS units
FROM history LEFT JOIN shop_lookup USING (shop_id) LEFT JOIN dictionary ON dict_name = 'city' AND term = city
GROUP BY ALL
