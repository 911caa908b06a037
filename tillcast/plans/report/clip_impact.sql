SELECT item_category_id, date_block_num, count(*) AS cells, count(*) FILTER (units > 20) AS cells_above,
       count(*) FILTER (units < 0) AS cells_below, sum(units) AS units, sum(clipped_units) AS clipped_units
FROM cells LEFT JOIN item_lookup USING (item_id) GROUP BY ALL
