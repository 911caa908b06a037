WITH totals AS (
    SELECT big_category, date_block_num, sum(units) AS units
    FROM history LEFT JOIN item_lookup USING (item_id) GROUP BY ALL
), means AS (
    SELECT big_category, calendar_month,
           sum(if(date_block_num % 12 + 1 = calendar_month, units, 0)) / if(calendar_month <= 10, 3, 2) AS mean_units
    FROM (SELECT *, unnest(range(1, 13))::INT AS calendar_month FROM totals) GROUP BY big_category, calendar_month
)
SELECT *, if(avg(mean_units) OVER category > 1e-9, mean_units / avg(mean_units) OVER category, NULL) AS seasonal_index
FROM means WINDOW category AS (PARTITION BY big_category)
