SELECT window_end_ms, category_id,
       row_number() OVER (PARTITION BY window_end_ms, category_id ORDER BY count(*) DESC, item_id)::INT AS rank,
       item_id, count(*) AS view_count
FROM ${sliding_views}
WHERE item_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY window_end_ms, category_id, item_id
QUALIFY rank <= 3
