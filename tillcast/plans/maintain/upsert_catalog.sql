WITH edits AS (
    SELECT * FROM item_lines WHERE item_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id)
)
SELECT item_id, if(e.line_id IS NULL, c.item_name, e.item_name) AS item_name,
       if(e.line_id IS NULL, c.item_category_id, e.item_category_id) AS item_category_id,
       CASE WHEN c.item_id IS NULL THEN 'inserted'
            WHEN e.line_id IS NOT NULL AND (c.item_name IS DISTINCT FROM e.item_name
                                            OR c.item_category_id IS DISTINCT FROM e.item_category_id) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT DISTINCT * FROM catalog_items) c FULL JOIN edits e USING (item_id)
