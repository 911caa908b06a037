SELECT item_id, item_category_id, big_category FROM item_lookup
