-- The ratings that the rating model learns from or is scored on.
SELECT seq, user_id, item_id, rating, ts_s
FROM item_feedback
WHERE kind = 'rate' AND rating BETWEEN 1 AND 5 AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts_s IS NOT NULL
