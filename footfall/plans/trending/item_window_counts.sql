SELECT item_id, window_end_ms, count(*) AS view_count
FROM ${sliding_views}
WHERE item_id IS NOT NULL
GROUP BY ALL
