WITH category_sales AS (
    SELECT item_category_id, count(*) AS sale_rows FROM sales_train JOIN item_lookup USING (item_id) GROUP BY ALL
), terms AS (
    SELECT unnest(['big_category', 'sub_category']) AS dict_name, unnest([big_term, sub_term]) AS term, sale_rows
    FROM category_terms LEFT JOIN category_sales USING (item_category_id)
    UNION ALL
    SELECT 'city', city, (SELECT count(*) FROM sales_train s WHERE s.shop_id = shop_lookup.shop_id) FROM shop_lookup
)
SELECT dict_name, term, count(*) AS sources, coalesce(sum(sale_rows), 0)::BIGINT AS sale_rows
FROM terms ANTI JOIN dictionary USING (dict_name, term) WHERE term IS NOT NULL GROUP BY ALL
