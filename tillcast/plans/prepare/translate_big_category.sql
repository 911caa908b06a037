SELECT item_id, item_category_id, big_term AS big_category, item_lookup.big_category AS big_category_en
FROM item_terms JOIN item_lookup USING (item_id, item_category_id)
