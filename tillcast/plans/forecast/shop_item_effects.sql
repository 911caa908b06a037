-- i, s and m are the effects of a cell's item, shop and month.
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, item_id, shop_id, date_block_num, clipped_units - avg(clipped_units) OVER () AS excess,
           0::DOUBLE AS i, 0::DOUBLE AS s, 0::DOUBLE AS m
    FROM cells
    UNION ALL
    SELECT * REPLACE (pass + 1 AS pass, sum(excess - i - s) OVER by_month / (count(*) OVER by_month + 5) AS m)
    FROM (
        SELECT * REPLACE (sum(excess - i - m) OVER by_shop / (count(*) OVER by_shop + 5) AS s)
        FROM (
            SELECT * REPLACE (sum(excess - s - m) OVER by_item / (count(*) OVER by_item + 5) AS i)
            FROM passes WHERE pass < 10 WINDOW by_item AS (PARTITION BY item_id)
        ) WINDOW by_shop AS (PARTITION BY shop_id)
    ) WINDOW by_month AS (PARTITION BY date_block_num)
)
SELECT kind, member_id, count(*) AS cells, min(effect) AS effect
FROM (
    SELECT unnest(['item', 'shop', 'month']) AS kind, unnest([item_id, shop_id, date_block_num]) AS member_id,
           unnest([i, s, m]) AS effect
    FROM passes WHERE pass = 10
)
GROUP BY ALL
