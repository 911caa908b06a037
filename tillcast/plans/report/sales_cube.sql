SELECT grouping(big_category, city, date_block_num)::INT AS rollup_level, big_category, city, date_block_num,
       count(DISTINCT item_id) AS item_count, sum(units) AS units, sum(if(units < 0, -units, 0)) AS returned_units,
       round(sum(if(has_price, item_price * units, 0)), 2) AS revenue
FROM history LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
GROUP BY CUBE (big_category, city, date_block_num) HAVING count(*) > 0
