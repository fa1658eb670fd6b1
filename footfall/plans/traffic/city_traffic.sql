WITH cities AS (
    SELECT DISTINCT user_id, lower(trim(city, ' ')) AS city FROM member_cities WHERE trim(city, ' ') <> ''
)
SELECT day::VARCHAR AS day_utc, coalesce(city, '(unknown)') AS city, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ${timed_views}
LEFT JOIN cities USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY ALL
