-- Holds as long as event times rise along the topic.
WITH events AS ${valid_topic_events}
SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS end_s, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys
FROM ${session_events}
GROUP BY user_id, session
