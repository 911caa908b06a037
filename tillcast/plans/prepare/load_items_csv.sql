SELECT line_id, status, item_name, item_id, item_category_id FROM item_lines
