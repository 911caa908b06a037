WITH item_months AS (
    SELECT item_id, date_block_num, sum(item_price * units) / sum(units) AS price, sum(units) AS units
    FROM history WHERE has_price AND units > 0 GROUP BY ALL
), points AS (
    SELECT a.item_id, ln(b.price / a.price) AS x, ln(b.units / a.units) AS y
    FROM item_months a JOIN item_months b ON a.item_id = b.item_id AND b.date_block_num = a.date_block_num + 1
)
SELECT item_category_id, count(DISTINCT item_id) AS item_count, count(*) AS points,
       if(var_pop(x) >= 1e-9, regr_slope(y, x), NULL) AS elasticity
FROM points LEFT JOIN item_lookup USING (item_id) GROUP BY item_category_id
