SELECT hour_end_ms AS window_end_ms, count(DISTINCT user_id) AS uv
FROM ${timed_views}
WHERE user_id IS NOT NULL
GROUP BY ALL
