SELECT 'behavior' AS topic, line, count(*) AS records FROM behavior_lines GROUP BY line
