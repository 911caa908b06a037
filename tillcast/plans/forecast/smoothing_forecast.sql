WITH RECURSIVE steps AS (
    SELECT shop_id, item_id, date_block_num, unnest(range(1, 10)) / 10 AS alpha, clipped_units AS level,
           0::DOUBLE AS sse
    FROM series WHERE date_block_num = first_month
    UNION ALL
    SELECT s.shop_id, s.item_id, s.date_block_num, alpha, alpha * s.clipped_units + (1 - alpha) * level,
           sse + (s.clipped_units - level) ** 2
    FROM steps p
    JOIN series s ON s.shop_id = p.shop_id AND s.item_id = p.item_id AND s.date_block_num = p.date_block_num + 1
), best AS (
    SELECT * FROM steps WHERE date_block_num = 33 QUALIFY sse <= min(sse) OVER (PARTITION BY shop_id, item_id) + 1e-9
)
SELECT shop_id, item_id, alpha, sse, level AS item_cnt_month
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY shop_id, item_id)
