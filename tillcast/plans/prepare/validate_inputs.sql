WITH keyed AS (
    SELECT 'sales_train' AS table_name, shop_id, item_id FROM sales_train
    UNION ALL
    SELECT 'forecast_requests', shop_id, item_id FROM forecast_requests
), counts AS (
    SELECT names.table_name, count(keyed.table_name) AS total_rows,
           count(keyed.table_name) FILTER (shop_id IS NULL OR item_id IS NULL) AS null_key,
           count(shop_id) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS unknown_shop,
           count(item_id) FILTER (item_id NOT IN (SELECT item_id FROM catalog_items)) AS unknown_item
    FROM (VALUES ('sales_train'), ('forecast_requests')) AS names (table_name)
    LEFT JOIN keyed ON keyed.table_name = names.table_name GROUP BY names.table_name
    UNION ALL BY NAME
    SELECT 'sales_train' AS table_name, count(*) AS total_rows,
           count(*) FILTER (date_block_num IS NULL OR date_block_num NOT BETWEEN 0 AND 33) AS bad_month,
           count(*) FILTER (sale_day IS NULL) AS bad_date,
           count(*) FILTER (date_diff('month', DATE '2021-01-01', sale_day) <> date_block_num) AS month_mismatch,
           count(*) FILTER (item_cnt_day IS NULL OR NOT isfinite(item_cnt_day)) AS bad_units,
           count(*) FILTER (NOT has_price) AS bad_price
    FROM counted_sales
    UNION ALL BY NAME
    SELECT 'catalog_items' AS table_name, count(*) AS total_rows, count(*) - count(DISTINCT item_id) AS repeated_id,
           count(*) - count(item_categories.item_category_id) AS unknown_category
    FROM catalog_items LEFT JOIN item_categories USING (item_category_id)
    UNION ALL BY NAME
    SELECT 'shops' AS table_name, count(*) AS total_rows, count(*) - count(shop_name) AS null_name FROM shops
    UNION ALL BY NAME
    SELECT 'item_categories' AS table_name, count(*) AS total_rows, count(*) - count(item_category_name) AS null_name
    FROM item_categories
)
SELECT table_name, check_name, bad_rows, total_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE bad_rows)
