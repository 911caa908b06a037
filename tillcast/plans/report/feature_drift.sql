WITH shares AS (
    SELECT date_block_num, high, avg(clipped_units) AS mean,
           (count(*) FILTER (clipped_units > low AND clipped_units <= high) + 1) / (count(*) + 5) AS share
    FROM (SELECT *, unnest([-1, 0, 1, 2, 5]) AS low, unnest([0, 1, 2, 5, 20]) AS high FROM series) GROUP BY ALL
)
SELECT 33 - t.date_block_num AS lag_no, min(t.mean) AS train_mean, min(s.mean) AS score_mean,
       sum((s.share - t.share) * ln(s.share / t.share)) AS psi
FROM shares t JOIN shares s ON s.date_block_num = t.date_block_num + 1 AND s.high = t.high GROUP BY ALL
