-- Each order's earliest creation.
SELECT * FROM order_events
WHERE event_type = 'create' AND ts_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts_s, seq) = 1
