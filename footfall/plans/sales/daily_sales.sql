WITH categories_of_items AS (
    SELECT item_id, category_id
    FROM behavior_events
    WHERE category_id IS NOT NULL
    GROUP BY item_id, category_id
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, category_id) = 1
), placed AS (
    SELECT *,
           order_id IN (SELECT order_id FROM order_events WHERE event_type = 'pay')
           AND order_id NOT IN (SELECT order_id FROM order_events WHERE event_type = 'cancel') AS sold
    FROM ${created_orders} LEFT JOIN categories_of_items USING (item_id)
)
SELECT make_timestamp(ts_s * 1000000)::DATE::VARCHAR AS day_utc,
       coalesce(category_id::VARCHAR, '(unknown)') AS category,
       count(*) AS placed_orders,
       count(*) FILTER (sold) AS sold_orders,
       count(DISTINCT user_id) FILTER (sold) AS buyers,
       coalesce(sum(amount_cents) FILTER (sold), 0)::BIGINT AS revenue_cents
FROM placed
GROUP BY ALL
