WITH steps AS (
    SELECT shop_id, item_id, item_category_id, date_block_num, clipped_units,
           lead(clipped_units) OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num) AS outcome
    FROM series LEFT JOIN item_lookup USING (item_id) WHERE date_block_num >= first_month
), ranges AS (
    SELECT item_category_id, clipped_units, n,
           outcomes[(n + 9) // 10] AS p10, outcomes[(n + 1) // 2] AS p50, outcomes[(9 * n + 9) // 10] AS p90
    FROM (
        SELECT item_category_id, clipped_units, count(*) AS n, list(outcome ORDER BY outcome) AS outcomes
        FROM steps WHERE date_block_num <= 32 GROUP BY ALL
    )
), pairs AS (
    SELECT shop_id, item_id, n, p10, p50, p90
    FROM steps m
    JOIN ranges r ON r.item_category_id IS NOT DISTINCT FROM m.item_category_id AND r.clipped_units = m.clipped_units
    WHERE date_block_num = 33
)
SELECT id, coalesce(n, 0) AS observations, p10, p50, p90 FROM forecast_requests LEFT JOIN pairs USING (shop_id, item_id)
