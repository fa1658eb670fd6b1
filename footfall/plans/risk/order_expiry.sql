SELECT order_id, user_id, amount_cents, o.ts_s + 900 AS deadline_s,
       (SELECT min(ts_s) FROM order_events e WHERE e.order_id = o.order_id AND e.event_type = 'pay') AS late_paid_s
FROM ${created_orders} o
WHERE o.ts_s + 900 < (SELECT max(ts_s) FROM order_events)
  AND NOT EXISTS (SELECT 1 FROM order_events e
                  WHERE e.order_id = o.order_id AND e.event_type IN ('pay', 'cancel') AND e.ts_s <= o.ts_s + 900)
