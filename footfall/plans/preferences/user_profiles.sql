SELECT user_id,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       min(ts_s) AS first_seen_s, max(ts_s) AS last_seen_s, count(DISTINCT day) AS active_days,
       (SELECT category_id FROM behavior_events c WHERE c.user_id = e.user_id AND c.category_id IS NOT NULL
        GROUP BY c.category_id ORDER BY count(*) DESC, c.category_id LIMIT 1) AS top_category_id,
       (SELECT count(DISTINCT f.item_id) FROM item_feedback f WHERE f.user_id = e.user_id AND kind = 'like') AS liked_items,
       (SELECT coalesce(sum(amount_cents), 0)::BIGINT FROM (SELECT DISTINCT * FROM order_events) o
        WHERE o.user_id = e.user_id AND event_type = 'pay') AS paid_cents
FROM ${dated_events} e
WHERE user_id IS NOT NULL
GROUP BY user_id
