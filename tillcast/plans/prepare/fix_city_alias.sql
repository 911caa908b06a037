SELECT shop_id, count(*) AS sale_rows, written_city, city
FROM sales_train LEFT JOIN shop_lookup USING (shop_id) GROUP BY ALL
