WITH revised AS (
    SELECT shop_id, item_id, date_block_num, count(*) FILTER (is_booked) AS late_rows,
           sum(if(is_booked, units, 0)) AS late_units, bool_and(is_booked) AS is_new,
           least(greatest(sum(units), 0), 20) - least(greatest(sum(if(is_booked, 0, units)), 0), 20) AS shift
    FROM all_sales WHERE date_block_num <= 33 GROUP BY ALL
)
SELECT date_block_num, count(*) AS cells, sum(late_rows)::BIGINT AS late_rows, sum(late_units) AS late_units,
       count(*) FILTER (is_new) AS new_cells, count(*) FILTER (shift <> 0) AS changed_cells,
       sum(shift) AS clipped_change
FROM revised GROUP BY date_block_num
