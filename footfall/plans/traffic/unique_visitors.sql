SELECT (ts_s // 3600 + 1) * 3600000 AS window_end_ms, count(DISTINCT user_id) AS uv
FROM ${valid_behavior_lines}
WHERE behavior = 'pv'
GROUP BY ALL
