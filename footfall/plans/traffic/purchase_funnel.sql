WITH journeys AS (
    SELECT user_id, item_id, min(ts_s) AS viewed_s, min(day) AS day
    FROM ${timed_views}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT *, (SELECT min(ts_s) FROM behavior_events e
               WHERE e.user_id = j.user_id AND e.item_id = j.item_id AND behavior IN ('cart', 'fav')
                 AND ts_s BETWEEN viewed_s AND viewed_s + 86400) AS wanted_s
    FROM journeys j
), purchases AS (
    SELECT *, (SELECT min(ts_s) FROM behavior_events e
               WHERE e.user_id = w.user_id AND e.item_id = w.item_id AND behavior = 'buy'
                 AND ts_s BETWEEN wanted_s AND viewed_s + 86400) AS bought_s
    FROM wanted w
)
SELECT day::VARCHAR AS day_utc, count(*) AS viewed, count(wanted_s) AS interested, count(bought_s) AS bought
FROM purchases
GROUP BY ALL
