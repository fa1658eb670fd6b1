-- Each item that a user has carted, favourited or bought.
SELECT DISTINCT user_id, item_id
FROM behavior_events
WHERE behavior IN ('cart', 'fav', 'buy') AND user_id IS NOT NULL AND item_id IS NOT NULL
