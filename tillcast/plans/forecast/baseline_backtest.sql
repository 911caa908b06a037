WITH cases AS (
    SELECT date_block_num AS target_month, clipped_units AS actual,
           [0, lag(clipped_units) OVER pair, avg(clipped_units) OVER (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
            lag(clipped_units, 12) OVER pair] AS rules
    FROM series WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num)
    QUALIFY date_block_num >= 22 AND date_block_num > first_month
)
SELECT method, target_month, count(*) AS pairs, sqrt(avg((forecast - actual) ** 2)) AS rmse,
       avg(abs(forecast - actual)) AS mae
FROM (SELECT *, unnest(['zero', 'last_month', 'mean_3', 'last_year']) AS method, unnest(rules) AS forecast FROM cases)
GROUP BY ALL
