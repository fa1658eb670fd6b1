-- Whether each user known before $cut_s bought in the three days from it.
SELECT user_id, count(*) FILTER (behavior = 'buy' AND ts_s BETWEEN $cut_s AND $cut_s + 259199) > 0 AS bought
FROM behavior_events
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING min(ts_s) < $cut_s
