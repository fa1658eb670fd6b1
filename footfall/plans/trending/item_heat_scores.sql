WITH viewed AS (SELECT item_id, ts_s, max(ts_s) OVER () AS now_s FROM ${timed_views} WHERE item_id IS NOT NULL)
SELECT item_id, count(*) AS view_count, max(ts_s) AS last_view_s, sum(pow(0.5, (now_s - ts_s) / 86400)) AS heat
FROM viewed
GROUP BY item_id
