WITH times AS (
    SELECT order_id, min(ts_s) FILTER (event_type = 'create') AS created_s, min(ts_s) FILTER (event_type = 'pay') AS paid_s,
           min(ts_s) FILTER (event_type = 'cancel') AS cancelled_s, max(max(ts_s)) OVER () AS now_s
    FROM order_events
    WHERE ts_s IS NOT NULL AND event_type IN ('create', 'pay', 'cancel')
    GROUP BY order_id
)
SELECT order_id, created_s, paid_s, cancelled_s,
       CASE WHEN created_s IS NULL THEN 'unmatched'
            WHEN paid_s <= created_s + 900 THEN 'paid'
            WHEN cancelled_s <= created_s + 900 THEN 'cancelled'
            WHEN paid_s IS NOT NULL THEN 'paid_late'
            WHEN now_s > created_s + 900 THEN 'expired'
            ELSE 'open' END AS status
FROM times
