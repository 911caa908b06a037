WITH item_days AS (
    SELECT item_id, sale_day, sum(units) AS units, count(DISTINCT shop_id) AS shop_count
    FROM history WHERE sale_day IS NOT NULL GROUP BY ALL
)
SELECT item_id, sale_day, units,
       coalesce(sum(units) OVER (item RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0)
           AS prior_units,
       shop_count
FROM item_days WINDOW item AS (PARTITION BY item_id ORDER BY sale_day)
QUALIFY sale_day - min(sale_day) OVER item >= 28 AND units >= 5 AND 28 * units > 5 * prior_units
