WITH timed AS (
    SELECT DISTINCT * FROM order_events WHERE ts_s IS NOT NULL
), findings AS (
    SELECT p.order_id, count(*) AS payments, coalesce(sum(p.amount_cents), 0)::BIGINT AS paid_cents,
           unnest([CASE WHEN count(o.seq) = 0 THEN 'no_order' END,
                   CASE WHEN count(*) > 1 THEN 'paid_twice' END,
                   CASE WHEN bool_or(p.ts_s < o.ts_s) THEN 'paid_before_order' END,
                   CASE WHEN bool_or(p.amount_cents <> o.amount_cents) THEN 'wrong_amount' END,
                   CASE WHEN p.order_id IN (SELECT order_id FROM timed WHERE event_type = 'cancel')
                        THEN 'paid_and_cancelled' END]) AS issue
    FROM timed p
    LEFT JOIN ${created_orders} o ON o.order_id = p.order_id
    WHERE p.event_type = 'pay'
    GROUP BY p.order_id
)
SELECT order_id, issue, payments, paid_cents FROM findings WHERE issue IS NOT NULL
