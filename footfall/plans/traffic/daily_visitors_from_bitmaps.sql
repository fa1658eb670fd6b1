WITH bits AS (SELECT DISTINCT day, ${visitor_bit} AS bit FROM ${timed_views} WHERE user_id IS NOT NULL)
SELECT days.day::VARCHAR AS day_utc, count(*) FILTER (bits.day = days.day) AS uv_day, count(DISTINCT bit) AS uv_week
FROM (SELECT DISTINCT day FROM bits) days
JOIN bits ON bits.day BETWEEN days.day - 6 AND days.day
GROUP BY ALL
