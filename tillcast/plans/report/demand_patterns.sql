SELECT *, CASE WHEN round(adi, 9) < 1.32 THEN if(round(cv2, 9) < 0.49, 'smooth', 'erratic')
               ELSE if(round(cv2, 9) < 0.49, 'intermittent', 'lumpy') END AS pattern
FROM (
    SELECT shop_id, item_id, count(*)::INT AS selling_months, (34 - min(date_block_num)) / count(*) AS adi,
           var_pop(units) / avg(units) ** 2 AS cv2
    FROM cells WHERE units > 0 GROUP BY ALL
)
