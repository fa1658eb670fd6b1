WITH suspicious AS (
    SELECT s.seq, s.user_id, s.ts_s, s.ip, count(*) AS failures
    FROM login_events s
    JOIN login_events f ON f.user_id = s.user_id AND f.ts_s BETWEEN s.ts_s - 300 AND s.ts_s
    WHERE s.outcome = 'success' AND f.outcome = 'fail'
    GROUP BY ALL
    HAVING failures >= 3
)
SELECT order_id, o.user_id, o.ts_s AS created_s, s.ts_s AS login_s, ip, failures
FROM ${created_orders} o
JOIN suspicious s ON s.user_id = o.user_id AND s.ts_s BETWEEN o.ts_s - 3600 AND o.ts_s
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.ts_s DESC, s.seq DESC) = 1
