WITH signals AS (
    SELECT user_id, category_id, 'fav' AS kind, NULL AS rating FROM behavior_events WHERE behavior = 'fav'
    UNION ALL
    SELECT user_id, category_id, kind, rating
    FROM item_feedback
    WHERE kind IN ('like', 'tag') OR (kind = 'rate' AND rating BETWEEN 1 AND 5)
)
SELECT user_id, category_id, count(*) FILTER (kind = 'fav') AS favs, count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'rate') AS ratings, count(*) FILTER (kind = 'tag') AS taggings,
       avg(rating) FILTER (kind = 'rate') AS mean_rating
FROM signals
WHERE user_id IS NOT NULL AND category_id IS NOT NULL
GROUP BY ALL
