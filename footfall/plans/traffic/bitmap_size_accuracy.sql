WITH sized AS (
    SELECT hour_end_ms, user_id, unnest([6, 12, 18, 27, 29]) AS size_log2 FROM ${timed_views} WHERE user_id IS NOT NULL
), bits AS (
    SELECT *, list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')],
                          lambda h, c: (h * 61 + c) % (1 << size_log2), 0::BIGINT) AS bit
    FROM sized
)
SELECT hour_end_ms AS window_end_ms, size_log2, count(DISTINCT user_id) AS exact_uv, count(DISTINCT bit) AS bitmap_uv,
       exact_uv - bitmap_uv AS missed
FROM bits
GROUP BY hour_end_ms, size_log2
