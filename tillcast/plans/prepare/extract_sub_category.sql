SELECT item_id, item_category_id, sub_term AS sub_category, coalesce(english, sub_term) AS sub_category_en
FROM item_terms LEFT JOIN dictionary ON dict_name = 'sub_category' AND term = sub_term
