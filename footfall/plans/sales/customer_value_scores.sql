WITH users AS (
    SELECT user_id, max(max(ts_s)) OVER () - max(ts_s) AS recency_s, count(DISTINCT order_id) AS paid_orders,
           coalesce(sum(amount_cents), 0)::BIGINT AS paid_cents
    FROM (SELECT DISTINCT * FROM order_events WHERE event_type = 'pay' AND user_id IS NOT NULL AND ts_s IS NOT NULL)
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_s DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY paid_cents) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM users
