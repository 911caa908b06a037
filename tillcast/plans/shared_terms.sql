-- Terms that the statements of several jobs share. tillcast.sqlspec puts a job's query after them.
WITH
counted_sales AS (
    SELECT *, if(isfinite(item_cnt_day), item_cnt_day, 0) AS units,
           coalesce(isfinite(item_price) AND item_price > 0, false) AS has_price,
           CASE WHEN regexp_full_match(sale_date, '\d\d\.\d\d\.\d{4}') AND sale_date NOT LIKE '%0000'
                THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END AS sale_day
    FROM sales_train
),
history AS (
    SELECT * FROM counted_sales WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 33
),
bookings AS (
    SELECT DISTINCT *, if(isfinite(item_cnt_day), item_cnt_day, 0) AS units FROM new_sales
),
all_sales AS (
    SELECT * FROM (
        SELECT shop_id, item_id, date_block_num, units, false AS is_booked FROM counted_sales
        UNION ALL
        SELECT shop_id, item_id, date_block_num, units, true FROM bookings
    ) WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num BETWEEN 0 AND 34
),
-- One row per pair and month with history rows.
cells AS (
    SELECT shop_id, item_id, date_block_num, sum(units) AS units, least(greatest(sum(units), 0), 20) AS clipped_units
    FROM history GROUP BY ALL
),
-- One row per pair in history and month 0..33, with or without rows.
series AS (
    SELECT shop_id, item_id, first_month, date_block_num::INT AS date_block_num,
           coalesce(clipped_units, 0) AS clipped_units
    FROM (
        SELECT *, unnest(range(34)) AS date_block_num
        FROM (SELECT shop_id, item_id, min(date_block_num) AS first_month FROM cells GROUP BY ALL)
    ) LEFT JOIN cells USING (shop_id, item_id, date_block_num)
),
levels AS (
    SELECT shop_id, item_id,
           sum(clipped_units) FILTER (date_block_num = 33) AS last_month,
           sum(clipped_units) FILTER (date_block_num = 22) AS last_year,
           avg(clipped_units) FILTER (date_block_num >= 31) AS mean_3,
           sum(clipped_units) FILTER (date_block_num >= 22) AS sum_12
    FROM series GROUP BY ALL
),
actuals AS (
    SELECT shop_id, item_id, least(greatest(sum(units), 0), 20) AS actual
    FROM all_sales WHERE date_block_num = 34 GROUP BY ALL
),
sparse_months AS (
    PIVOT cells ON date_block_num IN (
        0 AS item_cnt_month_0, 1 AS item_cnt_month_1, 2 AS item_cnt_month_2, 3 AS item_cnt_month_3,
        4 AS item_cnt_month_4, 5 AS item_cnt_month_5, 6 AS item_cnt_month_6, 7 AS item_cnt_month_7,
        8 AS item_cnt_month_8, 9 AS item_cnt_month_9, 10 AS item_cnt_month_10, 11 AS item_cnt_month_11,
        12 AS item_cnt_month_12, 13 AS item_cnt_month_13, 14 AS item_cnt_month_14, 15 AS item_cnt_month_15,
        16 AS item_cnt_month_16, 17 AS item_cnt_month_17, 18 AS item_cnt_month_18, 19 AS item_cnt_month_19,
        20 AS item_cnt_month_20, 21 AS item_cnt_month_21, 22 AS item_cnt_month_22, 23 AS item_cnt_month_23,
        24 AS item_cnt_month_24, 25 AS item_cnt_month_25, 26 AS item_cnt_month_26, 27 AS item_cnt_month_27,
        28 AS item_cnt_month_28, 29 AS item_cnt_month_29, 30 AS item_cnt_month_30, 31 AS item_cnt_month_31,
        32 AS item_cnt_month_32, 33 AS item_cnt_month_33
    ) USING sum(units) GROUP BY shop_id, item_id
),
pair_months AS (
    SELECT shop_id, item_id, coalesce(COLUMNS('item_cnt_month_.*'), 0) FROM sparse_months
),
clipped_months AS (
    SELECT shop_id, item_id, least(greatest(COLUMNS('item_cnt_month_.*'), 0), 20) FROM pair_months
),
dictionary AS (
    SELECT dict_name, entry.key AS term, entry.value ->> '$' AS english
    FROM name_dictionaries,
         json_each(if(json_valid(json_text) AND regexp_matches(json_text, '^\s*\{'), json_text, '{}')) AS entry
    QUALIFY entry.id = max(entry.id) OVER (PARTITION BY dict_name, entry.key) AND entry.type = 'VARCHAR'
),
category_terms AS (
    SELECT item_category_id,
           regexp_replace(COLUMNS('.*_term'), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM (
        SELECT item_category_id, string_split(item_category_name, '-')[1] AS big_term,
               coalesce(string_split(item_category_name, '-')[2], item_category_name) AS sub_term
        FROM item_categories
    )
),
item_terms AS (
    SELECT DISTINCT item_id, category_terms.* FROM catalog_items JOIN category_terms USING (item_category_id)
),
item_lookup AS (
    SELECT item_id, item_category_id, coalesce(english, big_term) AS big_category
    FROM item_terms LEFT JOIN dictionary ON dict_name = 'big_category' AND term = big_term
),
shop_lookup AS (
    SELECT shop_id, string_split(shop_name, ' ')[1] AS written_city,
           if(written_city = '!Якутск', 'Якутск', written_city) AS city
    FROM shops
),
pair_attributes AS (
    SELECT shop_id, item_id, item_category_id, big_category, city
    FROM (SELECT DISTINCT shop_id, item_id FROM history)
    LEFT JOIN item_lookup USING (item_id) LEFT JOIN shop_lookup USING (shop_id)
),
coded_attributes AS (
    SELECT shop_id, item_id, item_category_id,
           if(big_category IS NULL, NULL, dense_rank() OVER (ORDER BY big_category NULLS LAST) - 1) AS big_category,
           if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city NULLS LAST) - 1) AS city
    FROM pair_attributes
),
-- The unquoted fields of every delivered line; null if its quoting is broken.
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"|[^",]*),)+') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS f
    FROM (SELECT 'sales' AS kind, * FROM sales_csv_lines UNION ALL SELECT 'items', * FROM item_csv_lines)
),
checked_lines AS (
    SELECT *,
        [x IS NULL OR regexp_full_match(x, '-?\d+') AND try_cast(x AS BIGINT) IS NOT NULL FOR x IN f] AS is_id,
        [x IS NULL OR regexp_full_match(x, '-?\d+(\.\d+)?') AND isfinite(try_cast(x AS DOUBLE)) FOR x IN f] AS is_real
    FROM split_lines
),
sales_lines AS (
    SELECT line_id, file_name,
           CASE WHEN coalesce(line_text, '') IN ('', 'date,date_block_num,shop_id,item_id,item_price,item_cnt_day')
                     THEN 'skipped'
                WHEN f IS NULL OR len(f) <> 6 THEN 'bad_shape'
                WHEN is_id[2] AND (f[2] IS NULL OR try_cast(f[2] AS INT) IS NOT NULL)
                     AND is_id[3] AND is_id[4] AND is_real[5] AND is_real[6] THEN 'ok'
                ELSE 'bad_value' END AS status,
           if(status = 'ok', f, NULL) AS fields
    FROM checked_lines WHERE kind = 'sales'
),
item_lines AS (
    SELECT line_id,
           CASE WHEN f IS NULL OR len(f) <> 3 THEN 'bad_shape'
                WHEN is_id[2] AND is_id[3] THEN 'ok' ELSE 'bad_value' END AS status,
           if(status = 'ok', f[1], NULL) AS item_name,
           if(status = 'ok', f[2], NULL)::BIGINT AS item_id,
           if(status = 'ok', f[3], NULL)::BIGINT AS item_category_id
    FROM checked_lines WHERE kind = 'items' AND line_text NOT IN ('', 'item_name,item_id,item_category_id')
)
