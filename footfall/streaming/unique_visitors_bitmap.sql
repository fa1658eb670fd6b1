SELECT (ts_s // 3600 + 1) * 3600000 AS window_end_ms, count(DISTINCT bit) AS uv
FROM (SELECT ts_s, ${visitor_bit} AS bit FROM ${valid_behavior_lines} WHERE behavior = 'pv')
GROUP BY ALL
