SELECT ip, (floor(ts_s / 60)::BIGINT + step) * 60000 AS window_end_ms,
       count(DISTINCT user_id) FILTER (outcome = 'fail') AS failed_users, count(*) AS attempts,
       count(DISTINCT user_id) FILTER (outcome = 'success') AS entered_users
FROM (SELECT *, unnest(range(1, 11)) AS step FROM ${login_attempts})
WHERE ip IS NOT NULL
GROUP BY ip, window_end_ms
HAVING failed_users >= 10
