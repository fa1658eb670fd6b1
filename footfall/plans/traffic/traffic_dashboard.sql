WITH periods AS (
    SELECT user_id, item_id, behavior, unnest(['hour', 'day', 'all']) AS grain,
           unnest([strftime(make_timestamp(ts_s * 1000000), '%Y-%m-%d %H'), day::VARCHAR, 'all']) AS period_utc
    FROM ${dated_events}
    WHERE ts_s IS NOT NULL AND behavior IN ('pv', 'buy')
), totals AS (
    SELECT grain, period_utc,
           count(*) FILTER (behavior = 'pv') AS pv, count(DISTINCT user_id) FILTER (behavior = 'pv') AS uv,
           count(*) FILTER (behavior = 'buy') AS buys, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
    FROM periods
    GROUP BY ALL
), leaders AS (
    SELECT period_utc, item_id AS top_item_id
    FROM periods
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY period_utc, item_id
    QUALIFY row_number() OVER (PARTITION BY period_utc ORDER BY count(*) DESC, item_id) = 1
)
SELECT totals.*, top_item_id FROM totals LEFT JOIN leaders USING (period_utc)
