WITH trading_days AS (
    SELECT DISTINCT shop_id, sale_day, max(sale_day) OVER () AS horizon FROM history WHERE sale_day IS NOT NULL
), gaps AS (
    SELECT shop_id, horizon, sale_day + 1 AS first_day,
           lead(sale_day, 1, horizon + 1) OVER (PARTITION BY shop_id ORDER BY sale_day) - 1 AS last_day
    FROM trading_days
)
SELECT shop_id, first_day, last_day, (last_day - first_day + 1)::INT AS closed_days, last_day = horizon AS still_closed
FROM gaps WHERE closed_days >= 7
