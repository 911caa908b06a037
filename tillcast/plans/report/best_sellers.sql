WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shop_id, date_block_num ORDER BY units DESC, item_id) AS place
    FROM cells WHERE units > 0
)
SELECT a.shop_id, a.date_block_num, a.place::INT AS sales_rank, a.item_id, a.units, b.place AS previous_rank
FROM ranked a
LEFT JOIN ranked b ON b.shop_id = a.shop_id AND b.item_id = a.item_id AND b.date_block_num = a.date_block_num - 1
WHERE a.place <= 10
