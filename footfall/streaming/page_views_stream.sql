-- Holds as long as event times rise along the topic.
SELECT (ts_s // 3600 + 1) * 3600000 AS window_end_ms, count(*) AS pv
FROM ${valid_topic_events}
WHERE behavior = 'pv'
GROUP BY ALL
