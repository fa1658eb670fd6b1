WITH votes AS (
    SELECT * FROM item_feedback
    WHERE kind = 'rate' AND rating BETWEEN 1 AND 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts_s DESC, seq DESC) = 1
)
SELECT item_id, count(*) AS raters, avg(rating) AS mean_rating, median(rating) AS median_rating,
       max(ts_s) AS last_rated_s
FROM votes
GROUP BY item_id
