SELECT *, lag(date_block_num) OVER item AS previous_month, avg_price / lag(avg_price) OVER item AS ratio_to_previous,
       avg_price / max(avg_price) OVER item AS ratio_to_peak
FROM (
    SELECT item_id, date_block_num, sum(item_price * units) / sum(units) AS avg_price,
           min(item_price) AS min_price, max(item_price) AS max_price
    FROM history WHERE has_price AND units > 0 GROUP BY ALL
)
WINDOW item AS (PARTITION BY item_id ORDER BY date_block_num)
