-- The timed events of known users in an enclosing `events`, with the number of their session.
WITH gaps AS (
    SELECT *, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) AS gap_s
    FROM events
    WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
)
SELECT *, count(*) FILTER (gap_s > 1800) OVER (PARTITION BY user_id ORDER BY ts_s) AS session FROM gaps
