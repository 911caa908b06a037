SELECT item_id, item_category_id, big_term AS big_category FROM item_terms
