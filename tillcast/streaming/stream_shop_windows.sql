SELECT shop_id, timezone('UTC', (booked_on - days_back)::TIMESTAMP) AS window_start,
       count(*) AS sale_rows, sum(units) AS units, count(*) FILTER (units < 0) AS return_rows,
       count(*) FILTER (date_block_num < date_diff('month', DATE '2021-01-01', booked_on)) AS late_rows
FROM (SELECT *, timezone('UTC', booked_at)::DATE AS booked_on, unnest(range(7))::INT AS days_back FROM bookings)
WHERE shop_id IS NOT NULL GROUP BY ALL
