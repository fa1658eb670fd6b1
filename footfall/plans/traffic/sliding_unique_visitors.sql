SELECT window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ${sliding_views}
GROUP BY ALL
