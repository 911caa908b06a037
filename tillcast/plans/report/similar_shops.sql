WITH profiles AS (
    SELECT shop_id, item_id, sum_12, sqrt(sum(sum_12 * sum_12) OVER (PARTITION BY shop_id)) AS length
    FROM levels WHERE sum_12 > 0
), cosines AS (
    SELECT a.shop_id, b.shop_id AS other_shop_id, sum(a.sum_12 * b.sum_12) / min(a.length * b.length) AS similarity
    FROM profiles a JOIN profiles b ON a.item_id = b.item_id AND a.shop_id <> b.shop_id GROUP BY ALL
)
SELECT shop_id, (row_number() OVER nearest_first)::INT AS similarity_rank, other_shop_id, similarity
FROM cosines WINDOW nearest_first AS (PARTITION BY shop_id ORDER BY round(similarity, 9) DESC, other_shop_id)
QUALIFY similarity_rank <= 5
