SELECT user_id, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       max(ts_s) AS last_seen_s, first(item_id ORDER BY ts_s DESC, seq DESC) FILTER (ts_s IS NOT NULL) AS last_item_id
FROM behavior_events
WHERE user_id IS NOT NULL
GROUP BY user_id
