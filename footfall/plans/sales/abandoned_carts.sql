SELECT DISTINCT user_id, item_id, ts_s AS carted_s, (SELECT max(ts_s) FROM behavior_events) - ts_s AS idle_s,
       EXISTS (SELECT 1 FROM behavior_events e
               WHERE e.user_id = c.user_id AND e.item_id = c.item_id AND e.behavior = 'buy'
                 AND e.ts_s < c.ts_s) AS bought_before
FROM behavior_events c
WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND ts_s + 86400 < (SELECT max(ts_s) FROM behavior_events)
  AND NOT EXISTS (SELECT 1 FROM behavior_events e
                  WHERE e.user_id = c.user_id AND e.item_id = c.item_id
                    AND (e.behavior = 'buy' AND e.ts_s >= c.ts_s OR e.behavior = 'cart' AND e.ts_s > c.ts_s))
