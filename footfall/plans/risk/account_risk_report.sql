WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, device FROM login_events WHERE outcome = 'success'
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM uses a JOIN uses b USING (device) WHERE a.user_id <> b.user_id
), reach AS (
    SELECT user_id, user_id AS origin FROM links GROUP BY user_id HAVING user_id < min(other)
    UNION
    SELECT other, origin FROM reach JOIN links USING (user_id)
), findings AS (
    SELECT user_id, 1 AS guessing FROM ${login_failure_alerts}
    UNION ALL BY NAME SELECT user_id, order_id AS burst FROM ${fake_order_alerts}
    UNION ALL BY NAME SELECT user_id, order_id AS stolen FROM ${takeover_orders}
    UNION ALL BY NAME SELECT user_id, excess_clicks AS excess FROM ${ad_click_abuse}
    UNION ALL BY NAME SELECT user_id, origin FROM reach
), stakes AS (
    SELECT user_id, count(*) AS orders, sum(amount_cents) AS cents
    FROM ${created_orders}
    WHERE order_id IN (SELECT coalesce(burst, stolen) FROM findings)
    GROUP BY user_id
), users AS (
    SELECT user_id, count(guessing) AS guessing_runs, count(burst) AS burst_orders, count(stolen) AS stolen_orders,
           coalesce(sum(excess), 0)::BIGINT AS excess_clicks,
           (sign(guessing_runs) + sign(burst_orders) + sign(stolen_orders) + sign(excess_clicks))::INTEGER AS signals,
           min(origin) AS ring_id
    FROM findings
    GROUP BY user_id
)
SELECT users.*,
       (SELECT count(*) FROM users peer
        WHERE peer.ring_id = users.ring_id AND peer.user_id <> users.user_id AND peer.signals > 0) AS flagged_peers,
       coalesce(orders, 0) AS suspect_orders, coalesce(cents, 0)::BIGINT AS at_risk_cents
FROM users LEFT JOIN stakes USING (user_id)
WHERE signals > 0 OR flagged_peers > 0
