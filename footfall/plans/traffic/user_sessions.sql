WITH events AS (SELECT * FROM behavior_events)
SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS end_s, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS distinct_items
FROM ${session_events}
GROUP BY user_id, session
