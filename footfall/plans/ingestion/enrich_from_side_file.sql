SELECT seq, item_id, e.category_id, category_name, c.category_id IS NOT NULL AS is_known
FROM behavior_events e
LEFT JOIN categories c ON c.category_id = e.category_id
