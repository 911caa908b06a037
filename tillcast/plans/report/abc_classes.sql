WITH revenues AS (
    SELECT item_id, sum(item_price * units)::DECIMAL(30, 2) AS amount
    FROM history WHERE has_price AND date_block_num >= 22 GROUP BY item_id HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(amount) OVER best_first AS covered,
           sum(amount) OVER () AS total
    FROM revenues WINDOW best_first AS (ORDER BY amount DESC, item_id)
)
SELECT item_id, amount::DOUBLE AS revenue, revenue_rank, covered::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN covered - amount < 0.8 * total THEN 'A' WHEN covered - amount < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
