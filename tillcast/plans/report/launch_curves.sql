WITH item_months AS (
    SELECT item_id, date_block_num, sum(units) AS units FROM history GROUP BY ALL
), ages AS (
    SELECT item_id, launch, unnest(range(12))::INT AS age
    FROM (SELECT item_id, min(date_block_num) AS launch FROM item_months GROUP BY ALL) WHERE launch > 0
)
SELECT item_category_id, age, count(*) AS item_count, count(*) FILTER (units > 0) AS selling_items,
       avg(coalesce(units, 0)) AS mean_units
FROM (SELECT *, launch + age AS date_block_num FROM ages WHERE launch + age <= 33)
LEFT JOIN item_months USING (item_id, date_block_num) LEFT JOIN item_lookup USING (item_id) GROUP BY ALL
