WITH viewed AS (
    SELECT hour_end_ms, user_id, false AS added FROM ${timed_views}
    UNION ALL
    SELECT (ts_s // 3600 + 1) * 3600000, user_id, true FROM ${valid_behavior_lines} WHERE behavior = 'pv'
)
SELECT hour_end_ms AS window_end_ms, count(*) AS pv, count(DISTINCT user_id) AS uv, count(*) FILTER (added) AS added_pv
FROM viewed
GROUP BY ALL
