WITH compared AS (
    SELECT shop_id, date_block_num, cells.units AS now, ago
    FROM cells FULL JOIN (SELECT shop_id, item_id, date_block_num + 12 AS date_block_num, units AS ago FROM cells)
    USING (shop_id, item_id, date_block_num)
)
SELECT shop_id, date_block_num, coalesce(sum(now), 0) AS units, coalesce(sum(ago), 0) AS units_year_ago,
       coalesce(sum(now) FILTER (ago IS NULL), 0) AS added_units,
       coalesce(sum(ago) FILTER (now IS NULL), 0) AS dropped_units,
       coalesce(sum(now - ago), 0) AS continuing_change,
       if(sum(ago) > 0, coalesce(sum(now), 0) / sum(ago), NULL) AS growth_ratio
FROM (SELECT DISTINCT shop_id, date_block_num FROM series WHERE date_block_num >= 12)
LEFT JOIN compared USING (shop_id, date_block_num) GROUP BY shop_id, date_block_num
