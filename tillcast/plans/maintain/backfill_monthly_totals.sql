SELECT shop_id, item_id, date_block_num, count(*) AS sale_rows, sum(units) AS units,
       least(greatest(sum(units), 0), 20) AS clipped_units,
       round(sum(if(has_price, item_price * units, 0)), 2) AS revenue
FROM history GROUP BY ALL
