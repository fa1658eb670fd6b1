-- Each user's shares of the four behaviours.
SELECT user_id, avg((behavior = 'pv')::INT) AS pv_share, avg((behavior = 'cart')::INT) AS cart_share,
       avg((behavior = 'fav')::INT) AS fav_share, avg((behavior = 'buy')::INT) AS buy_share
FROM behavior_events
WHERE user_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
GROUP BY user_id
