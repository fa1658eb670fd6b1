SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(DISTINCT user_id) DESC, item_id)::INT AS rank,
       item_id, count(DISTINCT user_id) AS visitors
FROM ${sliding_views}
WHERE item_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY window_end_ms, item_id
QUALIFY rank <= 3
