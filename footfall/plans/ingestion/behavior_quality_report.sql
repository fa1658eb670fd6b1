SELECT coalesce(day::VARCHAR, 'unknown') AS day_utc,
       count(*) AS events,
       count(*) - count(user_id) AS null_users,
       count(*) - count(item_id) AS null_items,
       count(*) - count(category_id) AS null_categories,
       count(category_id) FILTER (category_id NOT IN (SELECT category_id FROM categories)) AS unknown_categories,
       count(*) - count(*) FILTER (behavior IN ('pv', 'cart', 'fav', 'buy')) AS odd_behaviors,
       count(*) - count(DISTINCT (user_id, item_id, category_id, behavior, ts_s)) AS resent
FROM ${dated_events}
GROUP BY day
